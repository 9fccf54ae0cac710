-- uses: channel_comments
WITH mentions AS (
    SELECT DISTINCT channel_id, sentiment_label, comment_id,
           lower(unnest(regexp_extract_all(comment_text, '[A-Za-z]+'))) AS word
    FROM channel_comments WHERE pos OR neg
), counts AS (
    SELECT channel_id, sentiment_label, word, count(*) AS with_label,
           (sum(count(*)) OVER (PARTITION BY channel_id, word) - count(*))::BIGINT AS with_other,
           (with_label + 1) / (with_other + 1) AS ratio
    FROM mentions GROUP BY channel_id, sentiment_label, word
)
SELECT channel_id, sentiment_label,
       row_number() OVER (
           PARTITION BY channel_id, sentiment_label ORDER BY ratio DESC, with_label DESC, word
       )::INT AS place,
       word, with_label, with_other, ratio
FROM counts WHERE with_label >= 3 AND with_label > with_other
QUALIFY place <= 10
