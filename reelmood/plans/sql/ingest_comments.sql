-- uses: written_comments
WITH written AS (SELECT * EXCLUDE (way) FROM written_comments WHERE way = 'limited')
FROM written UNION ALL FROM stored_comments ANTI JOIN written USING (comment_id)
