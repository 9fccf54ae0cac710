-- uses: fetch_outcomes
WITH fetches AS (
    SELECT *, max(run_id) FILTER (cause IS NULL) OVER (PARTITION BY request_key) AS last_good_run_id
    FROM fetch_outcomes WHERE way = 'limited' AND resource = 'commentThreads'
)
SELECT request_key AS video_id, run_id AS last_run_id, cause, page_no, error_text, last_good_run_id,
       count(*) OVER video AS failed_runs
FROM fetches
WHERE last_good_run_id IS NULL OR run_id > last_good_run_id
WINDOW video AS (PARTITION BY request_key)
QUALIFY run_id = max(run_id) OVER video
