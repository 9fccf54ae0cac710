-- uses: text_scores
SELECT comment_id, c.sentiment_label AS old_label, label AS sentiment_label,
       score AS sentiment_score, flag AS is_valid,
       c.sentiment_label IS DISTINCT FROM label AS label_changed
FROM stored_comments c JOIN text_scores ON raw_text = comment_text
