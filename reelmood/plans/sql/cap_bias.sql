-- uses: scored_records
SELECT run_id, video_id, count(*) AS record_count, count(*) FILTER (place > 500) AS dropped_count,
       avg(pos) AS pos_pct_all, avg(pos) FILTER (place <= 500) AS pos_pct_capped,
       pos_pct_capped - pos_pct_all AS bias
FROM (
    SELECT run_id, video_id, (sentiment_label = 'POSITIVE')::INT AS pos,
           row_number() OVER (PARTITION BY run_id, video_id ORDER BY record_id) AS place
    FROM scored_records WHERE video_id IS NOT NULL
)
GROUP BY run_id, video_id
