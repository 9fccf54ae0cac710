-- uses: run_status
SELECT run_id, count(*) AS request_count,
       count(*) FILTER (status = 'ok') AS ok_count,
       count(*) FILTER (status = 'not_found') AS not_found_count,
       count(*) FILTER (status = 'no_channel_data') AS no_channel_data_count,
       count(*) FILTER (status = 'fetch_failed') AS fetch_failed_count,
       ok_count / request_count AS completion_rate,
       count(*) FILTER (status = 'ok' AND failed_videos = 0) / request_count AS flawless_rate
FROM run_status
GROUP BY run_id
