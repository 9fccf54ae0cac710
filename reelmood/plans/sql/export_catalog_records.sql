WITH records AS (
    SELECT 'channels' AS table_name, channel_id AS row_key,
           [channel_id, channel_title, channel_url,
            replace(strftime(retrieved_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f'),
                    '.000000', '')
           ] AS fields
    FROM stored_channels
    UNION ALL
    SELECT 'videos', video_id,
           [video_id, channel_id, video_title,
            strftime(published_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ'),
            like_count::VARCHAR, comment_count::VARCHAR, video_url]
    FROM stored_videos
)
SELECT table_name, row_key,
       array_to_string([
           if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"',
              coalesce(field, ''))
           FOR field IN fields
       ], ',') AS csv_record
FROM records
