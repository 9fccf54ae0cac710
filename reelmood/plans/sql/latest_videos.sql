-- uses: listed_uploads
SELECT * EXCLUDE (way) FROM listed_uploads WHERE way = 'limited'
