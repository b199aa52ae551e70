-- Distinct leads that last-paid-click attribution credits to no click, with the reason.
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
l AS (SELECT DISTINCT lead_id, visitor_id, created_at, amount, status_id FROM leads WHERE lead_id IS NOT NULL),
seen AS (SELECT DISTINCT visitor_id FROM sessions),
clicks AS (SELECT visitor_id, visit_date FROM ranked WHERE pick = 1)
SELECT l.lead_id, l.visitor_id, l.created_at, l.amount, l.status_id,
    CASE
        WHEN l.visitor_id IS NULL THEN 'no_visitor_id'
        WHEN seen.visitor_id IS NULL THEN 'no_visit'
        WHEN c.visitor_id IS NULL THEN 'no_paid_visit'
        WHEN c.visit_date IS NULL THEN 'click_time_unknown'
        WHEN l.created_at IS NULL THEN 'lead_time_unknown'
        ELSE 'before_last_paid_click'
    END AS reason
FROM l
LEFT JOIN seen ON seen.visitor_id = l.visitor_id
LEFT JOIN clicks AS c ON c.visitor_id = l.visitor_id
WHERE l.lead_id NOT IN (SELECT lead_id FROM attributed WHERE lead_id IS NOT NULL)
