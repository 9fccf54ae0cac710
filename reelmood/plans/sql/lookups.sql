-- uses: page_entries
-- What the first item of page 1 says, for each search and channel lookup.
SELECT run_id, resource, request_key, fetched_at, len(items) = 0 AS is_empty,
       hit_id, title, uploads_playlist_id
FROM parsed_pages
LEFT JOIN (FROM page_entries WHERE page_item_no = 1 AND is_complete)
    USING (run_id, resource, request_key, page_no)
WHERE page_no = 1 AND resource IN ('search', 'channels')
