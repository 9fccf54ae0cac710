-- uses: newest_comment_records
SELECT video_id, to_timestamp(floor(epoch(published_at) / 3600) * 3600) AS hour_start,
       count(*) AS total_comments, count(*) FILTER (sentiment_label = 'POSITIVE') AS pos_count,
       total_comments - pos_count AS neg_count
FROM newest_comment_records
WHERE is_valid = 1 AND video_id IS NOT NULL AND published_at IS NOT NULL
GROUP BY video_id, hour_start
