-- uses: requested_uploads, text_scores
SELECT DISTINCT ON (e.way, comment_id) e.way, comment_id, request_key AS video_id, author_name,
       cleaned AS comment_text, like_count, e.published_at, label AS sentiment_label,
       score AS sentiment_score, NULL::VARCHAR AS raw_language, flag AS is_valid
FROM fetched_entries e
JOIN requested_uploads u ON u.way = e.way AND u.run_id = e.run_id AND u.video_id = request_key
JOIN text_scores ON raw_text = coalesce(e.comment_text, '')
WHERE resource = 'commentThreads'
ORDER BY e.run_id DESC, e.item_no DESC, request_key DESC
