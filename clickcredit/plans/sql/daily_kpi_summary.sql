-- Site-wide daily traffic, leads, purchases, revenue and spend.
WITH t AS (
    SELECT CAST(visit_date AS DATE) AS day, count(*) AS visits, count(DISTINCT visitor_id) AS visitors,
           count(*) FILTER (WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')) AS paid_visits
    FROM sessions WHERE visit_date IS NOT NULL GROUP BY 1
),
l AS (
    SELECT CAST(created_at AS DATE) AS day, count(*) AS leads, count(*) FILTER (WHERE (coalesce(status_id = 142, false) OR coalesce(closing_reason = 'Успешно реализовано', false))) AS purchases,
           coalesce(sum(coalesce(amount, 0)) FILTER (WHERE (coalesce(status_id = 142, false) OR coalesce(closing_reason = 'Успешно реализовано', false))), 0) AS revenue
    FROM (SELECT DISTINCT * FROM leads WHERE lead_id IS NOT NULL AND created_at IS NOT NULL) GROUP BY 1
),
s AS (SELECT CAST(campaign_date AS DATE) AS day, sum(daily_spent) AS spend FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads) WHERE campaign_date IS NOT NULL GROUP BY 1),
days AS (SELECT day FROM t UNION SELECT day FROM l UNION SELECT day FROM s)
SELECT days.day,
    CAST(coalesce(t.visits, 0) AS BIGINT) AS visits, CAST(coalesce(t.visitors, 0) AS BIGINT) AS visitors,
    CAST(coalesce(t.paid_visits, 0) AS BIGINT) AS paid_visits, CAST(coalesce(l.leads, 0) AS BIGINT) AS leads,
    CAST(coalesce(l.purchases, 0) AS BIGINT) AS purchases, CAST(coalesce(l.revenue, 0) AS BIGINT) AS revenue,
    CAST(coalesce(s.spend, 0) AS BIGINT) AS spend
FROM days LEFT JOIN t USING (day) LEFT JOIN l USING (day) LEFT JOIN s USING (day)
