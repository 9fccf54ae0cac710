-- uses: stream_hourly_sentiment
SELECT video_id, window_start, sum(total_comments)::BIGINT AS total_comments,
       sum(neg_count)::BIGINT AS neg_count, sum(neg_count) / sum(total_comments) AS neg_pct
FROM (
    SELECT *, hour_start - to_hours(unnest(range(6))) AS window_start FROM stream_hourly_sentiment
)
GROUP BY video_id, window_start
HAVING sum(total_comments) >= 5 AND 5 * sum(neg_count) >= 3 * sum(total_comments)
