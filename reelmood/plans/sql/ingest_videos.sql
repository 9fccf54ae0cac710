-- uses: written_videos
WITH written AS (SELECT * EXCLUDE (way) FROM written_videos WHERE way = 'limited')
FROM written UNION ALL FROM stored_videos ANTI JOIN written USING (video_id)
