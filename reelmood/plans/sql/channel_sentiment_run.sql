-- uses: run_status, run_restart_after_stop
SELECT request_id, run_id, status, s.channel_id, total_comments, pos_count, neg_count, neu_count,
       printf('Analyzed channel ''%s'' (%s). ', coalesce(channel_title, 'None'), c.channel_id)
       || if(total_comments = 0, 'No comments found for the latest videos.',
             printf('Total comments: %d, Positive: %.1f%%, Negative: %.1f%%, Neutral: %.1f%%.',
                    total_comments, pos_count / total_comments * 100,
                    neg_count / total_comments * 100, neu_count / total_comments * 100)) AS report
FROM run_status s
LEFT JOIN run_restart_after_stop c ON c.channel_id = if(status = 'ok', s.channel_id, NULL)
