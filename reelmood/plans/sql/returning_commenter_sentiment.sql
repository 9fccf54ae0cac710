-- uses: channel_comments
WITH moves AS (
    SELECT channel_id, CASE WHEN pos THEN 'pos' WHEN neg THEN 'neg' ELSE 'neu' END AS from_bucket,
           lead(from_bucket, 1, 'none') OVER (
               PARTITION BY channel_id, author_name ORDER BY published_at, comment_id) AS to_bucket
    FROM channel_comments WHERE author_name <> '' AND published_at IS NOT NULL
)
SELECT *, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY channel_id, from_bucket) AS transition_share
FROM moves
GROUP BY channel_id, from_bucket, to_bucket
