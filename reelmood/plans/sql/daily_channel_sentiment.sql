-- uses: channel_comments
WITH dated AS (
    SELECT *, (published_at AT TIME ZONE 'UTC')::DATE AS comment_day FROM channel_comments
), calendar AS (
    SELECT channel_id,
           unnest(generate_series(min(comment_day), max(comment_day), INTERVAL 1 DAY))::DATE
               AS comment_day
    FROM dated GROUP BY channel_id
), days AS (
    SELECT channel_id, comment_day, count(comment_id) AS total_comments,
           count(*) FILTER (pos) AS pos_count, count(*) FILTER (neg) AS neg_count
    FROM calendar LEFT JOIN dated USING (channel_id, comment_day)
    GROUP BY ALL
)
SELECT *, pos_count / nullif(total_comments, 0) AS pos_pct,
       (sum(total_comments) OVER week)::BIGINT AS comments_7d,
       sum(pos_count) OVER week / nullif(comments_7d, 0) AS pos_pct_7d
FROM days
WINDOW week AS (PARTITION BY channel_id ORDER BY comment_day RANGE INTERVAL 6 DAYS PRECEDING)
