-- uses: video_upsert, comment_upsert
WITH videos AS (
    SELECT 1 AS export_no FROM stored_videos UNION ALL SELECT 2 FROM video_upsert
), comments AS (
    SELECT 1 AS export_no, * FROM stored_comments UNION ALL SELECT 2, * FROM comment_upsert
), exports(export_no) AS (VALUES (1), (2))
SELECT export_no, 'channels' AS table_name,
       'channel_id,channel_title,channel_url,retrieved_at' AS header,
       (SELECT count(*) FROM stored_channels) AS record_count, NULL::BIGINT AS positive_count
FROM exports
UNION ALL
SELECT export_no, 'videos',
       'video_id,channel_id,video_title,published_at,like_count,comment_count,video_url',
       count(videos.export_no), NULL
FROM exports LEFT JOIN videos USING (export_no) GROUP BY export_no
UNION ALL
SELECT export_no, 'comments',
       'comment_id,video_id,author_name,comment_text,like_count,published_at,'
           || 'sentiment_label,sentiment_score,raw_language,is_valid',
       count(comment_id), count(*) FILTER (sentiment_label = 'POSITIVE')
FROM exports LEFT JOIN comments USING (export_no) GROUP BY export_no
UNION ALL
SELECT export_no, 'sentiment_summary',
       'video_id,total_comments,pos_count,neg_count,neu_count,avg_sentiment_score,'
           || 'pos_pct,neg_pct,neu_pct,channel_id,video_title',
       count(DISTINCT video_id), count(video_id) FILTER (sentiment_label = 'POSITIVE')
FROM exports LEFT JOIN (FROM comments WHERE is_valid = 1) USING (export_no) GROUP BY export_no
