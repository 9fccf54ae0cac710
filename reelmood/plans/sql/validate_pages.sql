-- uses: page_entries
SELECT run_id, resource, request_key, page_no, copies,
       CASE WHEN error IS NOT NULL THEN 'error'
            WHEN items IS NULL THEN 'malformed'
            WHEN gaps > 0 THEN 'incomplete'
            ELSE 'ok' END AS verdict,
       len(items)::INT AS item_count,
       CASE WHEN items IS NOT NULL THEN coalesce(gaps, 0)::INT END AS incomplete_items
FROM parsed_pages
LEFT JOIN (
    SELECT run_id, resource, request_key, page_no, count(*) AS gaps
    FROM page_entries WHERE NOT is_complete GROUP BY ALL
) USING (run_id, resource, request_key, page_no)
