-- uses: lookups, fetched_entries
SELECT way, c.run_id, c.request_key AS channel_id, item_no,
       listed_video_id AS video_id, e.title AS video_title, published_at
FROM lookups c
JOIN fetched_entries e ON e.run_id = c.run_id AND e.request_key = c.uploads_playlist_id
WHERE c.resource = 'channels' AND e.resource = 'playlistItems'
