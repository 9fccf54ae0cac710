-- uses: scored_records
SELECT to_timestamp(floor(epoch(fetched_at) / 600) * 600) AS window_start, count(*) AS record_count,
       count(*) FILTER (comment_id IS NULL OR video_id IS NULL) AS keyless_count,
       count(*) FILTER (is_valid = 0) AS blank_count,
       max(epoch_us(fetched_at) - epoch_us(published_at)) / 1e6 AS max_age_seconds
FROM scored_records
GROUP BY window_start
