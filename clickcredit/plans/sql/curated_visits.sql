-- Distinct dated visits with clean tags, their channel and a bot flag.
WITH bots AS (
    SELECT DISTINCT visitor_id FROM sessions WHERE visit_date IS NOT NULL GROUP BY visitor_id, visit_date::DATE HAVING count(*) > 50
),
cleaned AS (
    SELECT DISTINCT visitor_id, visit_date, split_part(landing_page, '?', 1) AS page,
           nullif(lower(regexp_replace(source, '^\s+|\s+$', '', 'g')), '') AS utm_source,
           nullif(lower(regexp_replace(medium, '^\s+|\s+$', '', 'g')), '') AS utm_medium,
           nullif(lower(regexp_replace(campaign, '^\s+|\s+$', '', 'g')), '') AS utm_campaign,
           nullif(lower(regexp_replace(content, '^\s+|\s+$', '', 'g')), '') AS utm_content
    FROM sessions
    WHERE visit_date IS NOT NULL
)
SELECT *,
       CASE WHEN utm_medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social') THEN 'paid'
            WHEN utm_medium = 'organic' THEN 'organic' ELSE 'other' END AS channel,
       visitor_id IN (SELECT visitor_id FROM bots) AS is_bot
FROM cleaned
