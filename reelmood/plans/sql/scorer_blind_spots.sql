-- uses: channel_comments, text_scores
SELECT channel_id, count(*) AS total_comments, count(*) FILTER (token_count = 0) AS no_tokens,
       count(*) FILTER (token_count > 0 AND NOT has_known_token) AS no_known_tokens,
       (no_tokens + no_known_tokens) / total_comments AS blind_share
FROM channel_comments JOIN text_scores ON raw_text = comment_text
GROUP BY channel_id
