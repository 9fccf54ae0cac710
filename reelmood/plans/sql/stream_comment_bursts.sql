WITH events AS (
    SELECT DISTINCT video_id, comment_id, published_at, epoch_us(published_at) AS micros
    FROM raw_comments
    WHERE video_id IS NOT NULL AND comment_id IS NOT NULL AND published_at IS NOT NULL
), pauses AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY video_id ORDER BY micros) AS pause FROM events
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY video_id ORDER BY micros) AS burst
    FROM pauses
)
SELECT video_id, min(published_at) AS burst_start, max(published_at) AS burst_end,
       count(*) AS comment_count
FROM numbered
GROUP BY video_id, burst
