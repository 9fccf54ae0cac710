-- uses: audience_overlap, channel_sentiment_summary
WITH RECURSIVE links AS (
    SELECT unnest([channel_a, channel_b]) AS here, unnest([channel_b, channel_a]) AS there
    FROM audience_overlap WHERE jaccard >= 0.01
), reachable AS (
    SELECT channel_id, channel_id AS here FROM channel_sentiment_summary
    UNION SELECT channel_id, there FROM reachable JOIN links USING (here)
), clusters AS (
    SELECT channel_id, min(here) AS cluster_id FROM reachable GROUP BY channel_id
)
SELECT channel_id, cluster_id, count(*) OVER peers AS cluster_size, pos_pct,
       sum(pos_count) OVER peers / sum(total_comments) OVER peers AS cluster_pos_pct
FROM clusters JOIN channel_sentiment_summary USING (channel_id)
WINDOW peers AS (PARTITION BY cluster_id)
