-- uses: requested_uploads
WITH fetches AS (
    SELECT run_id, 'search' AS resource, ref_value AS request_key
    FROM channel_requests JOIN parse_channel_refs USING (request_id) WHERE kind = 'search'
    UNION SELECT run_id, 'channels', channel_id FROM resolve_channels WHERE channel_id IS NOT NULL
    UNION SELECT run_id, 'playlistItems', uploads_playlist_id FROM resolve_channels
          WHERE status = 'ok'
    UNION SELECT run_id, 'commentThreads', video_id FROM requested_uploads WHERE way = 'limited'
), asked AS (
    SELECT fetches.*, coalesce(page_no, 1) AS page_no
    FROM fetches
    LEFT JOIN (FROM visited_pages WHERE way = 'limited') USING (run_id, resource, request_key)
)
SELECT asked.*,
       CASE WHEN copies IS NULL THEN 'absent' WHEN items IS NULL THEN 'broken' ELSE 'landed' END
           AS outcome,
       len(items)::INT AS item_count
FROM asked LEFT JOIN parsed_pages USING (run_id, resource, request_key, page_no)
