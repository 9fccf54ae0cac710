-- uses: valid_comments
SELECT video_id, sentiment_label,
       row_number() OVER (
           PARTITION BY video_id, sentiment_label
           ORDER BY like_count DESC NULLS LAST, sentiment_score DESC NULLS LAST, comment_id
       )::INT AS place,
       comment_id, author_name, comment_text, like_count, sentiment_score
FROM valid_comments WHERE pos OR neg
QUALIFY place <= 3
