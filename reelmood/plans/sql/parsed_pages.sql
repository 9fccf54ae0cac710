-- Each distinct page with its items, which are null if the page is broken.
SELECT run_id, resource, request_key, page_no, error, fetched_at, copies,
       CASE WHEN document IS NOT NULL THEN json_extract(document, '$.items[*]') END AS items,
       json_extract_string(document, '$.nextPageToken') IS NOT NULL AS has_token
FROM (
    SELECT *, count(*) AS copies,
           CASE WHEN error IS NULL AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
                THEN TRY_CAST(body AS JSON) END AS document
    FROM api_pages
    GROUP BY ALL
)
