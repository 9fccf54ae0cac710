-- uses: scored_records
WITH comments AS (
    (SELECT DISTINCT ON (comment_id) * FROM scored_records WHERE comment_id IS NOT NULL
     ORDER BY run_id DESC, record_id DESC)
    UNION ALL BY NAME FROM stored_comments ANTI JOIN raw_comments USING (comment_id)
)
SELECT video_id, count(*) AS total_comments,
       count(*) FILTER (sentiment_label = 'POSITIVE') AS pos_count,
       count(*) FILTER (sentiment_label = 'NEGATIVE') AS neg_count,
       total_comments - pos_count - neg_count AS neu_count,
       avg(sentiment_score) AS avg_sentiment_score, pos_count / total_comments AS pos_pct,
       neg_count / total_comments AS neg_pct, neu_count / total_comments AS neu_pct
FROM comments WHERE is_valid = 1 AND video_id IS NOT NULL
GROUP BY video_id
