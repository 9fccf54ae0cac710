-- uses: white_space
WITH checked AS (
    SELECT comment_id,
           v.video_id IS NULL AS unknown_video,
           contains(comment_text, chr(10))
               OR comment_text <> trim(comment_text, (SELECT characters FROM white_space))
               AS unclean_text,
           is_valid = 1 AND comment_text = '' AS valid_but_empty,
           comment_text <> '' AND sentiment_label IS NULL AS unscored_text,
           sentiment_label NOT IN ('POSITIVE', 'NEGATIVE') AS odd_label,
           (sentiment_label IS NULL) <> (sentiment_score IS NULL)
               OR sentiment_score < 0.5 OR sentiment_score > 1 AS bad_score,
           NOT (is_valid = 1 AND sentiment_label IS NOT NULL
                OR is_valid = 0 AND sentiment_label IS NULL) AS wrong_flag
    FROM stored_comments LEFT JOIN stored_videos v USING (video_id)
)
SELECT comment_id, fault
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (comment_id)) INTO NAME fault VALUE applies)
WHERE applies
