-- uses: video_summary_refresh
SELECT video_id, v.channel_id, (row_number() OVER uploads)::INT AS upload_no,
       coalesce(s.total_comments, 0) AS total_comments, pos_pct,
       pos_pct - lag(pos_pct) OVER uploads AS pos_pct_change,
       sum(pos_count) OVER (uploads ROWS 9 PRECEDING)
           / sum(s.total_comments) OVER (uploads ROWS 9 PRECEDING) AS pos_pct_last_ten
FROM stored_videos v LEFT JOIN video_summary_refresh s USING (video_id)
WHERE v.channel_id IS NOT NULL AND published_at IS NOT NULL
WINDOW uploads AS (PARTITION BY v.channel_id ORDER BY published_at, video_id)
