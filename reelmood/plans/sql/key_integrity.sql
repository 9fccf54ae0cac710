WITH entries AS (
    SELECT 'stored_channels' AS table_name, channel_id AS id, '' AS link, true AS is_linked
    FROM stored_channels
    UNION ALL
    SELECT 'stored_videos', video_id, channel_id,
           channel_id IN (SELECT channel_id FROM stored_channels)
    FROM stored_videos
    UNION ALL
    SELECT 'raw_videos', video_id, channel_id,
           channel_id IN (SELECT channel_id FROM stored_channels)
    FROM raw_videos
    UNION ALL
    SELECT 'stored_comments', comment_id, video_id, video_id IN (SELECT video_id FROM stored_videos)
    FROM stored_comments
    UNION ALL
    SELECT 'raw_comments', comment_id, video_id,
           video_id IN (SELECT video_id FROM stored_videos UNION SELECT video_id FROM raw_videos)
    FROM raw_comments
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, id) AS occurrences FROM entries
)
SELECT table_name, count(occurrences) AS row_count, count(occurrences) - count(id) AS null_keys,
       count(DISTINCT id) FILTER (occurrences > 1) AS repeated_keys,
       count(occurrences) - count(link) AS null_references,
       count(link) FILTER (is_linked IS NOT TRUE) AS orphan_rows
FROM unnest(['stored_channels', 'stored_videos', 'stored_comments', 'raw_videos', 'raw_comments'])
    AS names(table_name)
LEFT JOIN counted USING (table_name)
GROUP BY table_name
