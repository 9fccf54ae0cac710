-- uses: author_counts
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY channel_id) AS size
    FROM (FROM author_counts QUALIFY count(*) OVER (PARTITION BY author_name) <= 50)
)
SELECT a.channel_id AS channel_a, b.channel_id AS channel_b, count(*) AS shared_authors,
       count(*) / (a.size + b.size - count(*)) AS jaccard,
       sum(a.positives) / sum(a.comments) AS pos_pct_a,
       sum(b.positives) / sum(b.comments) AS pos_pct_b
FROM audiences a JOIN audiences b ON a.author_name = b.author_name AND a.channel_id < b.channel_id
GROUP BY a.channel_id, b.channel_id, a.size, b.size
HAVING count(*) >= 2
