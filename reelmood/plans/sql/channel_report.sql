-- uses: channel_sentiment_summary
SELECT channel_id,
       printf('Analyzed channel ''%s'' (%s). ', coalesce(channel_title, 'None'), channel_id)
       || coalesce(printf('Total comments: %d, '
                          || 'Positive: %.1f%%, Negative: %.1f%%, Neutral: %.1f%%.',
                          total_comments, pos_pct * 100, neg_pct * 100, neu_pct * 100),
                   'No comments found for the latest videos.') AS report
FROM stored_channels LEFT JOIN channel_sentiment_summary USING (channel_id)
