-- uses: newest_comment_records
SELECT channel_id, count(*) AS total_comments,
       count(*) FILTER (sentiment_label = 'POSITIVE') AS pos_count,
       total_comments - pos_count AS neg_count,
       pos_count / total_comments AS pos_pct, neg_count / total_comments AS neg_pct
FROM newest_comment_records LEFT JOIN stored_videos USING (video_id)
WHERE is_valid = 1 AND video_id IS NOT NULL
GROUP BY channel_id
