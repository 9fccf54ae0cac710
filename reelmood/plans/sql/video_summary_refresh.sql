-- uses: valid_comments
SELECT video_id, count(*) AS total_comments,
       count(*) FILTER (pos) AS pos_count, count(*) FILTER (neg) AS neg_count,
       total_comments - pos_count - neg_count AS neu_count,
       avg(sentiment_score) AS avg_sentiment_score,
       pos_count / total_comments AS pos_pct, neg_count / total_comments AS neg_pct,
       neu_count / total_comments AS neu_pct, channel_id, video_title
FROM valid_comments
GROUP BY video_id, channel_id, video_title
