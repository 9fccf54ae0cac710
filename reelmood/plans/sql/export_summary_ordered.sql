-- uses: video_summary_refresh
SELECT row_number() OVER (ORDER BY s.video_id) AS record_no,
       * REPLACE (nullif(video_id, '') AS video_id, nullif(channel_id, '') AS channel_id,
                  nullif(video_title, '') AS video_title)
FROM video_summary_refresh s
