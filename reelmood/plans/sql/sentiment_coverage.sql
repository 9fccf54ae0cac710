SELECT count(*) AS comments_stored,
       count(sentiment_score) FILTER (sentiment_label IS NOT NULL) AS scored_comments,
       scored_comments / nullif(comments_stored, 0) AS coverage,
       count(sentiment_score) FILTER (sentiment_label IN ('POSITIVE', 'NEGATIVE'))
           AS binary_comments,
       binary_comments / nullif(comments_stored, 0) AS binary_coverage
FROM stored_comments
