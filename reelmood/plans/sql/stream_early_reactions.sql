-- uses: newest_video_records, newest_comment_records
SELECT video_id, channel_id, count(*) AS total_comments,
       count(*) FILTER (sentiment_label = 'POSITIVE') AS pos_count,
       total_comments - pos_count AS neg_count, pos_count / total_comments AS pos_pct
FROM newest_video_records v JOIN newest_comment_records c USING (video_id)
WHERE is_valid = 1
  AND c.published_at >= v.published_at AND c.published_at < v.published_at + INTERVAL 24 HOURS
GROUP BY video_id, channel_id
