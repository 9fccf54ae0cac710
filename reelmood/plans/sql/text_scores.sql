-- uses: white_space, page_entries
-- Every comment text that occurs anywhere, cleaned and scored by the word list.
WITH texts AS (
    SELECT coalesce(comment_text, '') AS raw_text FROM raw_comments
    UNION SELECT comment_text FROM stored_comments
    UNION SELECT coalesce(comment_text, '') FROM page_entries
), split AS (
    SELECT raw_text, regexp_extract_all(raw_text, '[A-Za-z]+') AS tokens,
           trim(replace(raw_text, chr(10), ' '), (SELECT characters FROM white_space)) AS cleaned
    FROM texts
), weighed AS (
    SELECT raw_text, sum(weight) FILTER (place <= 512) AS cut, sum(weight) AS whole
    FROM (
        SELECT raw_text, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM split
    )
    JOIN sentiment_lexicon ON token = lower(word)
    GROUP BY raw_text
)
SELECT raw_text, cleaned, len(tokens)::INT AS token_count, cut IS NOT NULL AS has_known_token,
       coalesce(cut, 0)::BIGINT AS margin_cut, coalesce(whole, 0)::BIGINT AS margin_whole,
       CASE WHEN cleaned <> '' THEN if(margin_cut >= 0, 'POSITIVE', 'NEGATIVE') END AS label,
       CASE WHEN cleaned <> '' THEN (abs(margin_cut) + 1) / (abs(margin_cut) + 2) END AS score,
       (cleaned <> '')::INT AS flag
FROM split LEFT JOIN weighed USING (raw_text)
