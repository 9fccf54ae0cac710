-- uses: newest_comment_records
SELECT comment_id, token_count, margin_cut, margin_whole, sentiment_label AS label_cut,
       if(margin_whole >= 0, 'POSITIVE', 'NEGATIVE') AS label_whole,
       label_cut <> label_whole AS flipped
FROM newest_comment_records WHERE token_count > 512
