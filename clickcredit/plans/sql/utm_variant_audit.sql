-- Raw UTM triples that change when trimmed and lower-cased, with their traffic.
SELECT
    source, medium, campaign,
    lower(regexp_replace(source, '^\s+|\s+$', '', 'g')) AS norm_source,
    lower(regexp_replace(medium, '^\s+|\s+$', '', 'g')) AS norm_medium,
    lower(regexp_replace(campaign, '^\s+|\s+$', '', 'g')) AS norm_campaign,
    CAST(count(*) AS BIGINT) AS visits,
    CAST(count(DISTINCT visitor_id) AS BIGINT) AS visitors
FROM sessions
WHERE coalesce(source <> lower(regexp_replace(source, '^\s+|\s+$', '', 'g')), false)
   OR coalesce(medium <> lower(regexp_replace(medium, '^\s+|\s+$', '', 'g')), false)
   OR coalesce(campaign <> lower(regexp_replace(campaign, '^\s+|\s+$', '', 'g')), false)
GROUP BY source, medium, campaign
