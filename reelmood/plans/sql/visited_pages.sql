-- uses: page_entries
-- The pages that a client asks for, one after another, under each way of reading a fetch.
WITH RECURSIVE ways(way, resource, budget, is_strict) AS (
    VALUES ('limited', 'playlistItems', 10, true), ('limited', 'commentThreads', 500, true),
           ('lenient', 'playlistItems', 10, false), ('lenient', 'commentThreads', 500, false),
           ('unlimited', 'playlistItems', 1e18, true), ('unlimited', 'commentThreads', 1e18, true)
), headers AS (
    SELECT run_id, resource, request_key, page_no, error, has_token, len(items) AS item_count,
           min(page_item_no) FILTER (NOT is_complete) AS first_gap
    FROM parsed_pages LEFT JOIN page_entries USING (run_id, resource, request_key, page_no)
    GROUP BY ALL
), visits AS (
    SELECT DISTINCT ways.*, run_id, request_key, 1 AS page_no, 0::BIGINT AS items_before
    FROM api_pages JOIN ways USING (resource)
    UNION ALL
    SELECT visits.* REPLACE (page_no + 1 AS page_no, items_before + item_count AS items_before)
    FROM visits JOIN headers USING (run_id, resource, request_key, page_no)
    WHERE has_token AND items_before + item_count < budget
      AND NOT (is_strict AND first_gap IS NOT NULL)
)
SELECT visits.*, item_count, error,
       CASE WHEN has_token IS NULL THEN 'absent'
            WHEN item_count IS NULL THEN 'broken'
            WHEN is_strict AND items_before + first_gap <= budget THEN 'incomplete' END AS fault
FROM visits LEFT JOIN headers USING (run_id, resource, request_key, page_no)
