-- uses: text_scores
WITH judged AS (
    SELECT human_label, sentiment_label AS stored, label AS lexicon
    FROM stored_comments
    JOIN comment_labels USING (comment_id)
    JOIN text_scores ON raw_text = comment_text
    WHERE human_label IN ('POSITIVE', 'NEGATIVE')
), answers AS (
    FROM judged UNPIVOT INCLUDE NULLS (answer FOR scorer IN (stored, lexicon))
), matrices AS (
    SELECT scorer, count(human_label) AS asked,
           count(*) FILTER (answer = 'POSITIVE' AND answer = human_label) AS true_pos,
           count(*) FILTER (answer = 'POSITIVE' AND answer <> human_label) AS false_pos,
           count(*) FILTER (answer = 'NEGATIVE' AND answer = human_label) AS true_neg,
           count(*) FILTER (answer = 'NEGATIVE' AND answer <> human_label) AS false_neg,
           true_pos + false_pos + true_neg + false_neg AS answered
    FROM (VALUES ('stored'), ('lexicon')) scorers(scorer) LEFT JOIN answers USING (scorer)
    GROUP BY scorer
)
SELECT scorer, asked - answered AS abstained, true_pos, false_pos, true_neg, false_neg,
       (true_pos + true_neg) / nullif(answered, 0) AS accuracy,
       2 * true_pos / nullif(2 * true_pos + false_pos + false_neg, 0) AS f1
FROM matrices
