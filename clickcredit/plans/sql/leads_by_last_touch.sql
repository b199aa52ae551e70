-- Leads, paying leads and revenue by lead day and the visitor's funnel touch.
WITH ranked AS (
    SELECT
        visitor_id, source, medium, campaign,
        row_number() OVER (
            PARTITION BY visitor_id
            ORDER BY coalesce(medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social'), false) DESC,
                     visit_date DESC NULLS FIRST,
                     source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST
        ) AS pick
    FROM sessions
)
SELECT
    CAST(l.created_at AS DATE) AS lead_day,
    t.source AS utm_source, t.medium AS utm_medium, t.campaign AS utm_campaign,
    CAST(count(l.lead_id) AS BIGINT) AS leads,
    CAST(count(CASE WHEN l.amount <> 0 THEN 1 END) AS BIGINT) AS pu_count,
    CAST(sum(l.amount) AS BIGINT) AS revenue
FROM leads AS l
JOIN ranked AS t ON l.visitor_id = t.visitor_id AND t.pick = 1
GROUP BY ALL
