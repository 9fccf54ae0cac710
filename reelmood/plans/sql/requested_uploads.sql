-- uses: listed_uploads, resolve_channels
SELECT * FROM listed_uploads
SEMI JOIN (FROM resolve_channels WHERE status = 'ok') USING (run_id, channel_id)
