SELECT nullif(comment_id, '') AS comment_id, nullif(video_id, '') AS video_id,
       nullif(author_name, '') AS author_name, nullif(comment_text, '') AS comment_text, like_count,
       strftime(published_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS published_at,
       nullif(sentiment_label, '') AS sentiment_label, sentiment_score,
       nullif(raw_language, '') AS raw_language, is_valid
FROM stored_comments
