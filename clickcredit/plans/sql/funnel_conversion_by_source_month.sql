-- Monthly visitor-to-lead and lead-to-purchase rates per source of the last paid click.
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
a AS (SELECT * FROM attributed WHERE visit_date IS NOT NULL AND visitor_id IS NOT NULL)
SELECT CAST(date_trunc('month', visit_date) AS DATE) AS month, utm_source,
    CAST(count(DISTINCT visitor_id) AS BIGINT) AS visitors,
    CAST(count(DISTINCT CASE WHEN lead_id IS NOT NULL THEN visitor_id END) AS BIGINT) AS lead_visitors,
    CAST(count(DISTINCT CASE WHEN lead_id IS NOT NULL AND (coalesce(status_id = 142, false) OR coalesce(closing_reason = 'Успешно реализовано', false)) THEN visitor_id END) AS BIGINT) AS purchasers,
    count(DISTINCT CASE WHEN lead_id IS NOT NULL THEN visitor_id END) / count(DISTINCT visitor_id) AS visit_to_lead,
    count(DISTINCT CASE WHEN lead_id IS NOT NULL AND (coalesce(status_id = 142, false) OR coalesce(closing_reason = 'Успешно реализовано', false)) THEN visitor_id END)
        / nullif(count(DISTINCT CASE WHEN lead_id IS NOT NULL THEN visitor_id END), 0) AS lead_to_purchase
FROM a GROUP BY 1, 2
