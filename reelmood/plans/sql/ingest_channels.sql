-- uses: resolve_channels
WITH written AS (
    SELECT DISTINCT ON (channel_id) channel_id, channel_title,
           'https://www.video.example/channel/' || channel_id AS channel_url,
           fetched_at AS retrieved_at
    FROM resolve_channels r
    JOIN lookups c ON resource = 'channels' AND c.run_id = r.run_id AND request_key = channel_id
    WHERE status = 'ok'
    ORDER BY r.run_id DESC
)
FROM written UNION ALL FROM stored_channels ANTI JOIN written USING (channel_id)
