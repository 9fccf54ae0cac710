-- uses: fetched_entries, text_scores
WITH sightings AS (
    SELECT DISTINCT ON (request_key, comment_id) *
    FROM fetched_entries WHERE way = 'unlimited' AND resource = 'commentThreads'
    ORDER BY run_id DESC, item_no DESC
)
SELECT request_key AS video_id, comment_id, seen.run_id AS last_seen_run_id,
       min(later.run_id) AS missing_since_run_id, cleaned AS comment_text, like_count,
       label AS sentiment_label
FROM sightings seen
JOIN fetch_outcomes later USING (way, resource, request_key)
JOIN text_scores ON raw_text = coalesce(seen.comment_text, '')
WHERE cause IS NULL AND later.run_id > seen.run_id
GROUP BY ALL
