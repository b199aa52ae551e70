-- Daily visits and paid clicks with the part from bot visitor ids.
WITH bots AS (
    SELECT DISTINCT visitor_id FROM (
        SELECT visitor_id, CAST(visit_date AS DATE) AS d FROM sessions
        WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL
        GROUP BY 1, 2 HAVING count(*) > 50
    )
)
SELECT
    CAST(s.visit_date AS DATE) AS visit_day,
    CAST(count(*) AS BIGINT) AS visits,
    CAST(count(b.visitor_id) AS BIGINT) AS bot_visits,
    CAST(count(*) FILTER (WHERE s.medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')) AS BIGINT) AS paid_clicks,
    CAST(count(b.visitor_id) FILTER (WHERE s.medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')) AS BIGINT) AS bot_paid_clicks,
    count(b.visitor_id) / count(*) AS bot_share
FROM sessions AS s LEFT JOIN bots AS b ON s.visitor_id = b.visitor_id
WHERE s.visit_date IS NOT NULL
GROUP BY 1
