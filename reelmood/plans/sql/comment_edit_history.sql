-- uses: scored_records
WITH streaks AS (
    SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY record_id)
            - row_number() OVER (PARTITION BY comment_id, comment_text ORDER BY record_id) AS streak
    FROM scored_records WHERE comment_id IS NOT NULL
), versions AS (
    SELECT comment_id, comment_text, sentiment_label, streak, count(*) AS times_seen,
           min(record_id) AS first_record, arg_min(fetched_at, record_id) AS valid_from
    FROM streaks GROUP BY ALL
)
SELECT comment_id, (row_number() OVER history)::INT AS version_no, comment_text, sentiment_label,
       times_seen, valid_from, lead(valid_from) OVER history AS valid_to
FROM versions
WINDOW history AS (PARTITION BY comment_id ORDER BY first_record)
