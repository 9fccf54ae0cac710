-- uses: channel_comments
SELECT channel_id, author_name, count(*) AS comments, count(*) FILTER (pos) AS positives
FROM channel_comments WHERE author_name <> ''
GROUP BY ALL
