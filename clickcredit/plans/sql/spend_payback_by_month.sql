-- Purchases and revenue within so many days of the click, per month, source and medium with spend.
WITH ads AS (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads),
cohorts AS (
    SELECT date_trunc('month', campaign_date)::DATE AS month, utm_source, utm_medium, sum(daily_spent)::BIGINT AS spent
    FROM ads
    GROUP BY ALL
),
clicks AS (
    SELECT visitor_id, visit_date, source, medium
    FROM sessions
    WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
    QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY visit_date DESC NULLS FIRST, source, medium, campaign NULLS LAST) = 1
),
purchases AS (
    SELECT DISTINCT c.source, c.medium, c.visit_date, l.lead_id, l.created_at, coalesce(l.amount, 0) AS amount
    FROM clicks c
    JOIN leads l ON l.visitor_id = c.visitor_id AND l.created_at >= c.visit_date
    WHERE l.status_id = 142 OR l.closing_reason = 'Успешно реализовано'
)
SELECT month, utm_source, utm_medium, days_since_click, any_value(spent) AS spent, count(p.lead_id) AS purchases,
       coalesce(sum(p.amount), 0)::BIGINT AS revenue, coalesce(sum(p.amount), 0) / nullif(any_value(spent), 0)::DOUBLE AS payback
FROM cohorts
CROSS JOIN (SELECT unnest([0, 7, 14, 30, 60, 90]) AS days_since_click)
LEFT JOIN purchases p ON p.source = utm_source AND p.medium = utm_medium AND date_trunc('month', p.visit_date)::DATE = month
    AND p.created_at::DATE - p.visit_date::DATE <= days_since_click
GROUP BY month, utm_source, utm_medium, days_since_click
