-- uses: requested_uploads
SELECT DISTINCT ON (way, video_id) way, video_id, channel_id, video_title, published_at,
       0::BIGINT AS like_count, 0::BIGINT AS comment_count,
       'https://www.video.example/watch?v=' || video_id AS video_url
FROM requested_uploads
ORDER BY run_id DESC, item_no DESC, channel_id DESC
