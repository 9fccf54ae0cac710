-- uses: video_summary_refresh
WITH videos AS (
    SELECT *, nullif(sum(total_comments) OVER channel - total_comments, 0) AS k,
           (sum(pos_count) OVER channel - pos_count) / k AS rest_pos_pct,
           sum(pos_count) OVER channel / sum(total_comments) OVER channel AS c
    FROM video_summary_refresh WHERE channel_id IS NOT NULL
    WINDOW channel AS (PARTITION BY channel_id)
)
SELECT video_id, channel_id, total_comments, pos_pct, rest_pos_pct,
       CASE WHEN c NOT IN (0, 1)
            THEN (pos_pct - rest_pos_pct) / sqrt(c * (1 - c) * (1 / total_comments + 1 / k))
       END AS z_score
FROM videos
