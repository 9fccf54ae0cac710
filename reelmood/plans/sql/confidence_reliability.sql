SELECT sentiment_label, least(floor(20 * sentiment_score), 19)::INT AS band,
       count(*) AS total_comments, avg(sentiment_score) AS mean_confidence,
       count(*) FILTER (human_label = sentiment_label) AS agreeing,
       agreeing / total_comments AS accuracy
FROM stored_comments JOIN comment_labels USING (comment_id)
WHERE is_valid = 1 AND sentiment_score BETWEEN 0.5 AND 1
  AND sentiment_label IN ('POSITIVE', 'NEGATIVE') AND human_label IN ('POSITIVE', 'NEGATIVE')
GROUP BY sentiment_label, band
