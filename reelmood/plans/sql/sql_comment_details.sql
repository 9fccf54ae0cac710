SELECT comment_id, c.video_id, video_title, v.channel_id, channel_title, author_name, comment_text,
       c.like_count, c.published_at,
       CASE WHEN is_valid = 1 THEN
           CASE sentiment_label WHEN 'POSITIVE' THEN 'pos' WHEN 'NEGATIVE' THEN 'neg' ELSE 'neu' END
       END AS sentiment_bucket,
       sentiment_score
FROM stored_comments c
LEFT JOIN stored_videos v USING (video_id)
LEFT JOIN stored_channels USING (channel_id)
