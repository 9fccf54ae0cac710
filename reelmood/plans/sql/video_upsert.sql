-- uses: newest_video_records
SELECT video_id, channel_id, video_title, published_at,
       coalesce(like_count, 0) AS like_count, coalesce(comment_count, 0) AS comment_count,
       'https://www.video.example/watch?v=' || video_id AS video_url
FROM newest_video_records
UNION ALL FROM stored_videos ANTI JOIN raw_videos USING (video_id)
