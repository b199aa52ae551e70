-- Spend of days and campaigns with bot clicks, and the bots' share of it.
WITH bots AS (
    SELECT DISTINCT visitor_id FROM sessions WHERE visit_date IS NOT NULL GROUP BY visitor_id, visit_date::DATE HAVING count(*) > 50
),
clicks AS (
    SELECT visit_date::DATE AS day, source, medium, campaign, count(*) AS clicks,
           count(*) FILTER (visitor_id IN (SELECT visitor_id FROM bots)) AS bot_clicks
    FROM (SELECT DISTINCT * FROM sessions)
    WHERE visit_date IS NOT NULL AND medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
    GROUP BY ALL
),
spends AS (
    SELECT campaign_date::DATE AS day, utm_source, utm_medium, utm_campaign, sum(daily_spent)::BIGINT AS spent
    FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads)
    GROUP BY ALL
)
SELECT s.day, utm_source, utm_medium, utm_campaign, spent, clicks, bot_clicks, spent * bot_clicks / clicks::DOUBLE AS lost_spend
FROM spends s
JOIN clicks c ON c.day = s.day AND c.source = utm_source AND c.medium = utm_medium AND c.campaign = utm_campaign
WHERE spent > 0 AND bot_clicks > 0
