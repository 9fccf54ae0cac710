-- uses: parse_channel_refs, lookups
WITH identified AS (
    SELECT request_id, r.run_id, kind IS NULL OR s.is_empty AS is_unknown,
           if(kind = 'id', ref_value, s.hit_id) AS channel_id
    FROM channel_requests r
    JOIN parse_channel_refs USING (request_id)
    LEFT JOIN lookups s
        ON s.resource = kind AND s.run_id = r.run_id AND s.request_key = ref_value
)
SELECT request_id, i.run_id,
       CASE WHEN is_unknown THEN 'not_found'
            WHEN c.is_empty THEN 'no_channel_data'
            WHEN c.title IS NULL THEN 'fetch_failed'
            ELSE 'ok' END AS status,
       channel_id, c.title AS channel_title, c.uploads_playlist_id
FROM identified i
LEFT JOIN lookups c
    ON c.resource = 'channels' AND c.run_id = i.run_id AND c.request_key = channel_id
