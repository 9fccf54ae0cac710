-- uses: flatten_comment_pages, text_scores
SELECT run_id, video_id, page_no, page_item_no, comment_id,
       cleaned AS comment_text, label AS sentiment_label, score AS sentiment_score
FROM flatten_comment_pages c JOIN text_scores ON raw_text = coalesce(c.comment_text, '')
