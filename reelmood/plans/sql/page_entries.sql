-- uses: parsed_pages
-- Every item of every unbroken page, with the fields of all resources.
WITH entries AS (
    SELECT run_id, resource, request_key, page_no,
           generate_subscripts(items, 1)::INT AS page_item_no, unnest(items) AS item
    FROM parsed_pages
), fields AS (
    SELECT * EXCLUDE (item),
           item ->> '$.snippet.channelId' AS hit_id,
           item ->> '$.snippet.title' AS title,
           item ->> '$.contentDetails.relatedPlaylists.uploads' AS uploads_playlist_id,
           item ->> '$.contentDetails.videoId' AS listed_video_id,
           item ->> '$.snippet.topLevelComment.id' AS comment_id,
           item ->> '$.snippet.topLevelComment.snippet' AS detail,
           coalesce(detail ->> '$.publishedAt', item ->> '$.contentDetails.videoPublishedAt')
               AS time_text
    FROM entries
)
SELECT * EXCLUDE (detail, time_text),
       detail ->> '$.authorDisplayName' AS author_name,
       detail ->> '$.textDisplay' AS comment_text,
       coalesce((detail ->> '$.likeCount')::BIGINT, 0) AS like_count,
       CASE WHEN time_text
                SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:\d\d){2}(\.\d+)?(Z|[+-]\d\d:\d\d)'
            THEN TRY_CAST(time_text AS TIMESTAMPTZ) END AS published_at,
       CASE resource
           WHEN 'search' THEN hit_id IS NOT NULL
           WHEN 'channels' THEN title IS NOT NULL AND uploads_playlist_id IS NOT NULL
           WHEN 'playlistItems' THEN title IS NOT NULL AND listed_video_id IS NOT NULL
           ELSE comment_id IS NOT NULL AND detail IS NOT NULL
       END AS is_complete
FROM fields
