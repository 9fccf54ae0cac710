-- uses: written_videos, written_comments
SELECT video_id, count(*) AS total_comments,
       count(*) FILTER (sentiment_label = 'POSITIVE') AS pos_count,
       count(*) FILTER (sentiment_label = 'NEGATIVE') AS neg_count,
       0::BIGINT AS neu_count, avg(sentiment_score) AS avg_sentiment_score,
       pos_count / total_comments AS pos_pct, neg_count / total_comments AS neg_pct,
       0::DOUBLE AS neu_pct, channel_id, video_title
FROM written_comments JOIN written_videos USING (way, video_id)
WHERE way = 'unlimited' AND is_valid = 1
GROUP BY video_id, channel_id, video_title
