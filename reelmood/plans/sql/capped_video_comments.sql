-- uses: fetched_entries
SELECT run_id, request_key AS video_id, item_no,
       comment_id, author_name, comment_text, like_count, published_at
FROM fetched_entries WHERE resource = 'commentThreads' AND way = 'limited'
