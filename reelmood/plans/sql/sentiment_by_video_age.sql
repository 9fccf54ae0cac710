-- uses: channel_comments
WITH aged AS (
    SELECT *, (epoch_us(published_at) - epoch_us(uploaded_at)) / 3600e6 AS hours
    FROM channel_comments
)
SELECT channel_id,
       CASE WHEN hours IS NULL THEN 'unknown' WHEN hours < 0 THEN 'before'
            WHEN hours < 1 THEN 'first_hour' WHEN hours < 24 THEN 'first_day'
            WHEN hours < 168 THEN 'first_week' ELSE 'later' END AS age_band,
       count(*) AS total_comments, count(*) FILTER (pos) AS pos_count, avg(pos::INT) AS pos_pct,
       count(*) / sum(count(*)) OVER (PARTITION BY channel_id) AS volume_share
FROM aged
GROUP BY channel_id, age_band
