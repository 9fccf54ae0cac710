-- uses: white_space
WITH RECURSIVE records AS (
    SELECT DISTINCT record_id, regexp_extract_all(comment_text, '[A-Za-z]+') AS tokens,
           trim(comment_text, (SELECT characters FROM white_space)) <> '' AS has_text
    FROM raw_comments
), words AS (
    SELECT record_id, lower(unnest(tokens)) AS word, generate_subscripts(tokens, 1) AS place
    FROM records
), splits AS (
    SELECT DISTINCT word, word AS rest, []::INT[] AS weights FROM words
    UNION ALL
    SELECT word, '##' || substring(rest, max(length(piece)) + 1),
           list_append(weights, arg_max(weight, length(piece)))
    FROM splits JOIN model_pieces ON starts_with(rest, piece)
    GROUP BY word, rest, weights
), texts AS (
    SELECT record_id, flatten(list(coalesce(weights, [0]) ORDER BY place)) AS weights
    FROM words LEFT JOIN (FROM splits WHERE rest = '##') USING (word)
    GROUP BY record_id
), logits AS (
    SELECT record_id, has_text, coalesce(len(weights[:512]), 0)::INT AS pieces,
           coalesce(len(weights) > 512, false) AS truncated,
           coalesce(list_sum(weights[:512]) / 1000 / sqrt(pieces), 0) AS z
    FROM records LEFT JOIN texts USING (record_id)
)
SELECT record_id, CASE WHEN has_text THEN if(z >= 0, 'POSITIVE', 'NEGATIVE') END AS sentiment_label,
       CASE WHEN has_text THEN 1 / (1 + exp(-abs(z))) END AS sentiment_score, pieces, truncated
FROM logits
