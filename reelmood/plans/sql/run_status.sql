-- uses: requested_uploads, capped_video_comments
WITH sound AS (
    FROM fetch_outcomes WHERE way = 'limited' AND cause IS NULL
), videos AS (
    SELECT run_id, channel_id, video_id, count(*) AS listings,
           (run_id, video_id) NOT IN (
               SELECT (run_id, request_key) FROM sound WHERE resource = 'commentThreads'
           ) AS has_failed,
           (SELECT count(*) FROM capped_video_comments c
            WHERE c.run_id = u.run_id AND c.video_id = u.video_id) AS taken
    FROM requested_uploads u WHERE way = 'limited'
    GROUP BY run_id, channel_id, video_id
), outcomes AS (
    SELECT request_id, r.run_id, channel_input, channel_id,
           if(status = 'ok' AND s.request_key IS NULL, 'fetch_failed', status) AS status
    FROM resolve_channels r
    JOIN channel_requests USING (request_id)
    LEFT JOIN sound s
        ON resource = 'playlistItems' AND s.run_id = r.run_id AND request_key = uploads_playlist_id
)
SELECT outcomes.*, coalesce(sum(listings), 0)::BIGINT AS videos_found,
       count(*) FILTER (has_failed) AS failed_videos,
       coalesce(sum(taken), 0)::BIGINT AS comments_fetched
FROM outcomes LEFT JOIN videos USING (run_id, channel_id)
GROUP BY ALL
