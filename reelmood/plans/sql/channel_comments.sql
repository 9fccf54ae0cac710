-- uses: valid_comments
SELECT * FROM valid_comments WHERE channel_id IS NOT NULL
