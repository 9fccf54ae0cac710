-- uses: scored_records
SELECT record_id, comment_id, sentiment_label, sentiment_score, is_valid FROM scored_records
