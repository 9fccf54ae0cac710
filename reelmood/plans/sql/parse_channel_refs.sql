-- uses: white_space
WITH stripped AS (
    SELECT request_id, trim(channel_input, (SELECT characters FROM white_space)) AS text
    FROM channel_requests
), typed AS (
    SELECT *, contains(text, 'video.example') AS is_link FROM stripped
), ruled AS (
    SELECT request_id,
           CASE WHEN starts_with(text, 'UC') AND length(text) >= 10 THEN ['id', text]
                WHEN is_link AND regexp_matches(text, '/channel/[^/?]')
                    THEN ['id', regexp_extract(text, '/channel/([^/?]+)', 1)]
                WHEN is_link AND contains(text, '/@') THEN ['search', split_part(text, '/@', -1)]
                WHEN is_link THEN ['search', split_part(text, '/', -1)]
                WHEN starts_with(text, '@') THEN ['search', substring(text, 2)]
                WHEN text IS NOT NULL THEN ['search', text] END AS parsed
    FROM typed
)
SELECT request_id, parsed[1] AS kind, parsed[2] AS ref_value FROM ruled
