SELECT DISTINCT * FROM raw_videos
WHERE video_id IS NOT NULL
QUALIFY record_id = max(record_id) OVER (PARTITION BY video_id)
