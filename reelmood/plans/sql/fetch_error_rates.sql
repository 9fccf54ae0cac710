-- uses: parsed_pages
SELECT run_id, resource,
       CASE WHEN error IS NOT NULL THEN 'error' WHEN items IS NULL THEN 'malformed' ELSE 'ok' END
           AS outcome,
       error AS error_text, count(*) AS page_count, count(DISTINCT request_key) AS key_count,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, resource) AS page_share
FROM parsed_pages
GROUP BY run_id, resource, outcome, error_text
