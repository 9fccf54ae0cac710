SELECT channel_id, count(DISTINCT v.video_id) AS videos_stored,
       count(v.video_id) FILTER (comment_id IS NULL) AS videos_without_comments,
       count(comment_id) AS comments_stored,
       count(*) FILTER (comment_text <> '') AS non_empty_comments,
       count(sentiment_label) FILTER (comment_text <> '') AS labeled_comments,
       labeled_comments / nullif(non_empty_comments, 0) AS labeled_share
FROM stored_channels
LEFT JOIN stored_videos v USING (channel_id)
LEFT JOIN stored_comments USING (video_id)
GROUP BY channel_id
