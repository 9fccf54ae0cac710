-- uses: page_entries
SELECT run_id, request_key AS channel_id, page_no, page_item_no,
       title AS channel_title, uploads_playlist_id
FROM page_entries WHERE resource = 'channels' AND is_complete
