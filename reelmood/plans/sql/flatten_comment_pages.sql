-- uses: page_entries
SELECT run_id, request_key AS video_id, page_no, page_item_no,
       comment_id, author_name, comment_text, like_count, published_at
FROM page_entries WHERE resource = 'commentThreads' AND is_complete
