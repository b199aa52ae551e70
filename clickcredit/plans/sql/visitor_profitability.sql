-- Each clicking visitor's share of the ad spend beside what the visitor paid.
WITH clicks AS (
    SELECT DISTINCT *, visit_date::DATE AS day
    FROM sessions
    WHERE visit_date IS NOT NULL AND medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
),
numbered AS (SELECT *, count(*) OVER (PARTITION BY day, source, medium, campaign) AS sharing FROM clicks),
spends AS (
    SELECT campaign_date::DATE AS day, utm_source, utm_medium, utm_campaign, sum(daily_spent) AS spent
    FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads)
    GROUP BY ALL
),
costs AS (
    SELECT visitor_id, count(*) AS clicks, coalesce(sum(spent::DOUBLE / sharing), 0) AS ad_cost
    FROM numbered n
    LEFT JOIN spends s ON s.day = n.day AND utm_source = source AND utm_medium = medium AND utm_campaign = campaign
    GROUP BY visitor_id
),
bought AS (
    SELECT visitor_id, count(*) AS purchases, sum(coalesce(amount, 0))::BIGINT AS revenue
    FROM (SELECT DISTINCT ON (lead_id) * FROM leads WHERE status_id = 142 OR closing_reason = 'Успешно реализовано')
    GROUP BY visitor_id
)
SELECT visitor_id, clicks, ad_cost, coalesce(purchases, 0) AS purchases, coalesce(revenue, 0) AS revenue, coalesce(revenue, 0) - ad_cost AS profit
FROM costs
LEFT JOIN bought USING (visitor_id)
