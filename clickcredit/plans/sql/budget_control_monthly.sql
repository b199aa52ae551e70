-- Planned and actual spend per month and campaign tags.
WITH ads AS (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads),
plans AS (
    SELECT date_trunc('month', plan_date)::DATE AS month, utm_source, utm_medium, utm_campaign, sum(planned_spend)::BIGINT AS planned,
           sum(planned_spend) FILTER (plan_date::DATE <= (SELECT max(campaign_date)::DATE FROM ads))::BIGINT AS planned_to_date
    FROM (SELECT DISTINCT * FROM spend_plan)
    GROUP BY ALL
),
spends AS (
    SELECT date_trunc('month', campaign_date)::DATE AS month, utm_source, utm_medium, utm_campaign, sum(daily_spent)::BIGINT AS spent
    FROM ads
    GROUP BY ALL
)
SELECT coalesce(p.month, s.month) AS month, coalesce(p.utm_source, s.utm_source) AS utm_source,
       coalesce(p.utm_medium, s.utm_medium) AS utm_medium, coalesce(p.utm_campaign, s.utm_campaign) AS utm_campaign,
       coalesce(planned, 0) AS planned, coalesce(planned_to_date, 0) AS planned_to_date, coalesce(spent, 0) AS spent,
       coalesce(spent, 0) - coalesce(planned_to_date, 0) AS deviation
FROM plans p
FULL JOIN spends s ON p.month = s.month AND p.utm_source IS NOT DISTINCT FROM s.utm_source
    AND p.utm_medium IS NOT DISTINCT FROM s.utm_medium AND p.utm_campaign IS NOT DISTINCT FROM s.utm_campaign
