-- uses: text_scores
-- Each distinct comment record, cleaned and scored.
SELECT DISTINCT r.* REPLACE (cleaned AS comment_text), token_count, margin_cut, margin_whole,
       label AS sentiment_label, score AS sentiment_score, flag AS is_valid
FROM raw_comments r JOIN text_scores ON raw_text = coalesce(r.comment_text, '')
