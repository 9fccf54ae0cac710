-- uses: scored_records
SELECT * FROM scored_records
WHERE comment_id IS NOT NULL
QUALIFY record_id = max(record_id) OVER (PARTITION BY comment_id)
