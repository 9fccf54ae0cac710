-- uses: ingest_channels, ingest_videos, ingest_comments
SELECT channel_id, channel_title, retrieved_at,
       count(DISTINCT v.video_id) AS videos_stored, count(comment_id) AS comments_stored,
       count(*) FILTER (is_valid = 1) AS total_comments,
       count(*) FILTER (is_valid = 1 AND sentiment_label = 'POSITIVE') AS pos_count,
       count(*) FILTER (is_valid = 1 AND sentiment_label = 'NEGATIVE') AS neg_count,
       total_comments - pos_count - neg_count AS neu_count
FROM ingest_channels
LEFT JOIN ingest_videos v USING (channel_id)
LEFT JOIN ingest_comments USING (video_id)
GROUP BY channel_id, channel_title, retrieved_at
