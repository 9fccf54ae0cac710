-- Scored stored comments on some video, with that video's channel and time if it is known.
SELECT c.*, v.channel_id, v.video_title, v.published_at AS uploaded_at,
       sentiment_label IS NOT DISTINCT FROM 'POSITIVE' AS pos,
       sentiment_label IS NOT DISTINCT FROM 'NEGATIVE' AS neg
FROM stored_comments c LEFT JOIN stored_videos v USING (video_id)
WHERE is_valid = 1 AND c.video_id IS NOT NULL
