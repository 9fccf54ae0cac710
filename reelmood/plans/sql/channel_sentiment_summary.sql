-- uses: valid_comments
SELECT channel_id, count(*) AS total_comments,
       count(*) FILTER (pos) AS pos_count, count(*) FILTER (neg) AS neg_count,
       total_comments - pos_count - neg_count AS neu_count,
       pos_count / total_comments AS pos_pct, neg_count / total_comments AS neg_pct,
       neu_count / total_comments AS neu_pct
FROM valid_comments
GROUP BY channel_id
