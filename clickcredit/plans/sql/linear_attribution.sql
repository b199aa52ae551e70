-- Each lead shared equally among all earlier paid visits of its visitor.
WITH t AS (
    SELECT DISTINCT * FROM sessions
    WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social') AND visitor_id IS NOT NULL AND visit_date IS NOT NULL
),
l AS (SELECT DISTINCT * FROM leads WHERE lead_id IS NOT NULL AND visitor_id IS NOT NULL AND created_at IS NOT NULL),
p AS (
    SELECT l.lead_id, (coalesce(l.status_id = 142, false) OR coalesce(l.closing_reason = 'Успешно реализовано', false)) AS bought, coalesce(l.amount, 0) AS amount, l.created_at,
           t.visit_date, t.source, t.medium, t.campaign, t.landing_page, t.content,
           count(*) OVER (PARTITION BY l.lead_id) AS k,
           row_number() OVER (
               PARTITION BY l.lead_id
               ORDER BY t.visit_date, t.source ASC NULLS LAST, t.medium ASC NULLS LAST, t.campaign ASC NULLS LAST
           ) AS pos
    FROM l JOIN t ON l.visitor_id = t.visitor_id AND t.visit_date <= l.created_at
)
SELECT source AS utm_source, medium AS utm_medium, campaign AS utm_campaign,
    sum(1.0 / k) AS credited_leads,
    sum(CASE WHEN bought THEN 1.0 / k ELSE 0 END) AS credited_purchases,
    sum(CASE WHEN bought THEN amount / k ELSE 0 END) AS credited_revenue
FROM p GROUP BY ALL
