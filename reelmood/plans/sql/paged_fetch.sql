-- uses: visited_pages
SELECT run_id, resource, request_key,
       CASE WHEN count(fault) > 0 THEN 'failed'
            WHEN sum(item_count) >= max(budget) THEN 'budget'
            ELSE 'complete' END AS outcome,
       count(*)::INT AS pages_asked, coalesce(sum(item_count), 0)::BIGINT AS items_received
FROM visited_pages WHERE way = 'lenient'
GROUP BY ALL
