SELECT run_id, video_id,
       row_number() OVER (PARTITION BY run_id, video_id ORDER BY record_id)::INT AS item_no,
       record_id, comment_id
FROM (SELECT DISTINCT * FROM raw_comments WHERE video_id IS NOT NULL)
QUALIFY item_no <= 500
