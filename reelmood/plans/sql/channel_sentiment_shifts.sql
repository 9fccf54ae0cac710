-- uses: daily_channel_sentiment
WITH splits AS (
    SELECT channel_id, s.comment_day AS shift_day,
           sum(d.total_comments) FILTER (d.comment_day < s.comment_day)::BIGINT AS comments_before,
           sum(d.total_comments) FILTER (d.comment_day >= s.comment_day)::BIGINT AS comments_after,
           sum(d.pos_count) FILTER (d.comment_day < s.comment_day) / comments_before
               AS pos_pct_before,
           sum(d.pos_count) FILTER (d.comment_day >= s.comment_day) / comments_after
               AS pos_pct_after,
           sum(d.pos_count) / sum(d.total_comments) AS pooled
    FROM daily_channel_sentiment s JOIN daily_channel_sentiment d USING (channel_id)
    WHERE s.total_comments > 0
    GROUP BY channel_id, s.comment_day
)
SELECT DISTINCT ON (channel_id) * EXCLUDE (pooled),
       (pos_pct_after - pos_pct_before)
           / sqrt(pooled * (1 - pooled) * (1 / comments_after + 1 / comments_before)) AS z_score
FROM splits
WHERE comments_before > 0 AND pooled NOT IN (0, 1)
QUALIFY abs(z_score) >= max(abs(z_score)) OVER (PARTITION BY channel_id) * (1 - 1e-12)
ORDER BY shift_day
