-- uses: author_counts
SELECT channel_id, sum(comments)::BIGINT AS total_comments, count(*) AS commenters,
       sum(positives) / sum(comments) AS pos_pct, avg(positives / comments) AS author_pos_pct,
       max(comments) / sum(comments) AS top_author_share
FROM author_counts
GROUP BY channel_id
