-- uses: fetch_outcomes
-- The items that each sound fetch delivers.
SELECT way, e.*, (items_before + page_item_no)::INT AS item_no
FROM visited_pages
JOIN page_entries e USING (run_id, resource, request_key, page_no)
SEMI JOIN (FROM fetch_outcomes WHERE cause IS NULL) USING (way, run_id, resource, request_key)
WHERE item_no <= budget
