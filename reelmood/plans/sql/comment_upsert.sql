-- uses: newest_comment_records
SELECT comment_id, video_id, author_name, comment_text, coalesce(like_count, 0) AS like_count,
       published_at, sentiment_label, sentiment_score, NULL::VARCHAR AS raw_language, is_valid
FROM newest_comment_records
UNION ALL FROM stored_comments ANTI JOIN raw_comments USING (comment_id)
