-- uses: newest_video_records, newest_comment_records
WITH videos AS (
    FROM newest_video_records WHERE channel_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY channel_id ORDER BY published_at DESC NULLS LAST, video_id) <= 10
), comments AS (
    FROM newest_comment_records
    QUALIFY row_number() OVER (
        PARTITION BY video_id ORDER BY published_at DESC NULLS LAST, comment_id) <= 500
)
SELECT channel_id, count(DISTINCT video_id) AS videos_found,
       count(sentiment_label) AS total_comments,
       count(*) FILTER (sentiment_label = 'POSITIVE') AS pos_count,
       total_comments - pos_count AS neg_count, pos_count / nullif(total_comments, 0) AS pos_pct
FROM videos LEFT JOIN comments USING (video_id)
GROUP BY channel_id
