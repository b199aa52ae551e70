-- Daily funnel of every fully tagged campaign key whose summed spend is not zero.
WITH spend AS (
    SELECT CAST(campaign_date AS DATE) AS day, utm_source, utm_medium, utm_campaign, sum(daily_spent) AS spent
    FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads)
    GROUP BY ALL
),
visitors AS (
    SELECT
        CAST(visit_date AS DATE) AS day, source AS utm_source, medium AS utm_medium, campaign AS utm_campaign,
        count(DISTINCT visitor_id) AS visitors
    FROM sessions
    GROUP BY ALL
),
ranked AS (
    SELECT
        visitor_id, source, medium, campaign,
        row_number() OVER (
            PARTITION BY visitor_id
            ORDER BY coalesce(medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social'), false) DESC,
                     visit_date DESC NULLS FIRST,
                     source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST
        ) AS pick
    FROM sessions
),
outcomes AS (
    SELECT
        CAST(l.created_at AS DATE) AS day,
        t.source AS utm_source, t.medium AS utm_medium, t.campaign AS utm_campaign,
        count(l.lead_id) AS leads,
        count(CASE WHEN l.amount <> 0 THEN 1 END) AS pu_count,
        sum(l.amount) AS revenue
    FROM leads AS l
    JOIN ranked AS t ON l.visitor_id = t.visitor_id AND t.pick = 1
    GROUP BY ALL
)
SELECT
    s.utm_source, s.utm_medium, s.utm_campaign,
    strftime(s.day, '%d-%m-%Y') AS visit_day,
    CAST(coalesce(v.visitors, 0) AS BIGINT) AS visitors,
    CAST(s.spent AS BIGINT) AS spent,
    CAST(coalesce(o.leads, 0) AS BIGINT) AS leads,
    CAST(coalesce(o.pu_count, 0) AS BIGINT) AS pu_count,
    CAST(coalesce(o.revenue, 0) AS BIGINT) AS revenue
FROM spend AS s
LEFT JOIN visitors AS v
    ON s.day = v.day AND s.utm_source = v.utm_source AND s.utm_medium = v.utm_medium
    AND s.utm_campaign = v.utm_campaign
LEFT JOIN outcomes AS o
    ON s.day = o.day AND s.utm_source = o.utm_source AND s.utm_medium = o.utm_medium
    AND s.utm_campaign = o.utm_campaign
WHERE s.spent <> 0
    AND s.day IS NOT NULL AND s.utm_source IS NOT NULL
    AND s.utm_medium IS NOT NULL AND s.utm_campaign IS NOT NULL
