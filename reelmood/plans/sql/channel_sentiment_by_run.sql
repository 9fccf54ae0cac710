-- uses: scored_records
-- Rebuilds both tables in full for every run. Stored rows have no run, and yield to any record.
WITH runs AS (
    SELECT run_id AS as_of FROM raw_comments UNION SELECT run_id FROM raw_videos
), comments AS (
    SELECT DISTINCT ON (as_of, comment_id) as_of, video_id, sentiment_label, is_valid
    FROM (FROM scored_records WHERE comment_id IS NOT NULL UNION ALL BY NAME FROM stored_comments)
    JOIN runs ON run_id IS NULL OR run_id <= as_of
    ORDER BY run_id DESC NULLS LAST, record_id DESC
), videos AS (
    SELECT DISTINCT ON (as_of, video_id) as_of, video_id, channel_id
    FROM (FROM raw_videos UNION ALL BY NAME FROM stored_videos)
    JOIN runs ON run_id IS NULL OR run_id <= as_of
    ORDER BY run_id DESC NULLS LAST, record_id DESC
)
SELECT as_of AS run_id, channel_id, count(*) AS total_comments,
       count(*) FILTER (sentiment_label = 'POSITIVE') AS pos_count,
       count(*) FILTER (sentiment_label = 'NEGATIVE') AS neg_count,
       pos_count / total_comments AS pos_pct
FROM comments JOIN videos USING (as_of, video_id)
WHERE is_valid = 1 AND channel_id IS NOT NULL
GROUP BY as_of, channel_id
