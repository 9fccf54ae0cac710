-- uses: newest_comment_records
SELECT comment_id,
       CASE WHEN s.comment_id IS NULL THEN 'new'
            WHEN r.comment_text <> s.comment_text THEN 'edited'
            WHEN s.comment_text <> '' AND (s.sentiment_label IS NULL OR s.sentiment_score IS NULL)
                THEN 'unscored'
            ELSE 'unchanged' END AS change_kind,
       if(change_kind = 'unchanged', s.sentiment_label, r.sentiment_label) AS sentiment_label,
       if(change_kind = 'unchanged', s.sentiment_score, r.sentiment_score) AS sentiment_score
FROM newest_comment_records r LEFT JOIN stored_comments s USING (comment_id)
