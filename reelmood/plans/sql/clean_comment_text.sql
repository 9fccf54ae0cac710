-- uses: scored_records
SELECT record_id, comment_id, comment_text, is_valid FROM scored_records
