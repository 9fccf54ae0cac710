-- uses: valid_comments
SELECT ['video', 'channel', NULL, 'all'][grouping(channel_id, video_id) + 1] AS grain,
       channel_id, video_id, count(*) AS total_comments,
       count(*) FILTER (pos) AS pos_count, count(*) FILTER (neg) AS neg_count,
       total_comments - pos_count - neg_count AS neu_count, pos_count / total_comments AS pos_pct,
       count(DISTINCT nullif(author_name, '')) AS commenters
FROM valid_comments
GROUP BY ROLLUP (channel_id, video_id)
HAVING count(*) > 0
