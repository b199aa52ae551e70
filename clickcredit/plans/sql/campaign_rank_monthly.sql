-- Each month's five best campaigns by credited revenue, equal revenue sharing a rank.
WITH ranked AS (
    SELECT visitor_id, visit_date, source, medium, campaign,
        row_number() OVER (
            PARTITION BY visitor_id
            ORDER BY visit_date DESC NULLS FIRST, source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST
        ) AS pick
    FROM sessions WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
),
attributed AS (
    SELECT c.visitor_id, c.visit_date, c.source AS utm_source, c.medium AS utm_medium, c.campaign AS utm_campaign,
           l.lead_id, l.amount, l.status_id, l.closing_reason
    FROM ranked AS c
    LEFT JOIN leads AS l ON c.visitor_id = l.visitor_id AND c.visit_date <= l.created_at
    WHERE c.pick = 1
),
credited AS (
    SELECT CAST(date_trunc('month', visit_date) AS DATE) AS month, utm_source, utm_medium, utm_campaign,
        count(DISTINCT visitor_id) AS visitors,
        count(DISTINCT lead_id) AS leads,
        count(DISTINCT CASE WHEN (coalesce(status_id = 142, false) OR coalesce(closing_reason = 'Успешно реализовано', false)) THEN lead_id END) AS purchases
    FROM attributed
    WHERE visit_date IS NOT NULL AND utm_source IS NOT NULL AND utm_medium IS NOT NULL AND utm_campaign IS NOT NULL
    GROUP BY ALL
),
revenue AS (
    SELECT month, utm_source, utm_medium, utm_campaign, sum(coalesce(amount, 0)) AS revenue
    FROM (
        SELECT DISTINCT CAST(date_trunc('month', visit_date) AS DATE) AS month, utm_source, utm_medium, utm_campaign,
               lead_id, amount
        FROM attributed
        WHERE lead_id IS NOT NULL AND (coalesce(status_id = 142, false) OR coalesce(closing_reason = 'Успешно реализовано', false))
          AND visit_date IS NOT NULL AND utm_source IS NOT NULL AND utm_medium IS NOT NULL AND utm_campaign IS NOT NULL
    )
    GROUP BY ALL
),
cost AS (
    SELECT CAST(date_trunc('month', campaign_date) AS DATE) AS month, utm_source, utm_medium, utm_campaign,
           sum(daily_spent) AS cost
    FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads)
    WHERE campaign_date IS NOT NULL AND utm_source IS NOT NULL AND utm_medium IS NOT NULL AND utm_campaign IS NOT NULL
    GROUP BY ALL
),
keys AS (
    SELECT month, utm_source, utm_medium, utm_campaign FROM credited
    UNION SELECT month, utm_source, utm_medium, utm_campaign FROM cost
),
roi AS (
SELECT k.month, k.utm_source, k.utm_medium, k.utm_campaign,
    CAST(coalesce(c.cost, 0) AS BIGINT) AS cost,
    CAST(coalesce(cr.visitors, 0) AS BIGINT) AS visitors,
    CAST(coalesce(cr.leads, 0) AS BIGINT) AS leads,
    CAST(coalesce(cr.purchases, 0) AS BIGINT) AS purchases,
    CAST(coalesce(r.revenue, 0) AS BIGINT) AS revenue,
    CAST(coalesce(r.revenue, 0) - coalesce(c.cost, 0) AS DOUBLE) / nullif(coalesce(c.cost, 0), 0) AS romi
FROM keys AS k
LEFT JOIN credited AS cr USING (month, utm_source, utm_medium, utm_campaign)
LEFT JOIN revenue AS r USING (month, utm_source, utm_medium, utm_campaign)
LEFT JOIN cost AS c USING (month, utm_source, utm_medium, utm_campaign)
)
SELECT month, utm_source, utm_medium, utm_campaign, revenue, cost, rank
FROM (SELECT *, CAST(dense_rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS INTEGER) AS rank FROM roi)
WHERE rank <= 5
