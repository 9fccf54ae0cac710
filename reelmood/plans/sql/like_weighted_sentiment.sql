-- uses: valid_comments
SELECT video_id, count(*) AS total_comments, sum(weight - 1)::BIGINT AS total_likes,
       avg(pos::INT) AS pos_pct, sum(weight * pos::INT) / sum(weight) AS weighted_pos_pct,
       sum(weight * neg::INT) / sum(weight) AS weighted_neg_pct
FROM (SELECT *, if(like_count > 0, like_count, 0) + 1 AS weight FROM valid_comments)
GROUP BY video_id
