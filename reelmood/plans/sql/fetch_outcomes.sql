-- uses: visited_pages
SELECT way, run_id, resource, request_key,
       max(fault) AS cause, max(page_no) AS page_no, max(error) AS error_text
FROM visited_pages
GROUP BY ALL
