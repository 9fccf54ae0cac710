-- uses: channel_sentiment_summary
WITH shares AS (
    SELECT channel_id, total_comments AS n, pos_pct AS p, 1.96::DOUBLE AS z
    FROM channel_sentiment_summary WHERE channel_id IS NOT NULL
)
SELECT channel_id, channel_title, n AS total_comments, p AS pos_pct,
       if(p = 0, 0, (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)))
                    / (1 + z * z / n)) AS pos_lower_bound,
       row_number() OVER (ORDER BY pos_lower_bound DESC, channel_id) AS place
FROM shares LEFT JOIN stored_channels USING (channel_id)
