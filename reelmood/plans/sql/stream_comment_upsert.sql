-- uses: comment_upsert
-- However the feed arrives, it ends in the table that one batch would give.
SELECT * FROM comment_upsert
