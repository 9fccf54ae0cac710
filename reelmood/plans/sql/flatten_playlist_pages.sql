-- uses: page_entries
SELECT run_id, request_key AS playlist_id, page_no, page_item_no,
       listed_video_id AS video_id, title AS video_title, published_at
FROM page_entries WHERE resource = 'playlistItems' AND is_complete
