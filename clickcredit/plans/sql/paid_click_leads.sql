-- The ten largest deals beside the last paid click that preceded them.
WITH ranked AS (
    SELECT
        visitor_id, visit_date, source, medium, campaign,
        row_number() OVER (
            PARTITION BY visitor_id
            ORDER BY visit_date DESC NULLS FIRST,
                     source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST
        ) AS pick
    FROM sessions
    WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
),
clicks AS (SELECT * FROM ranked WHERE pick = 1)
SELECT
    c.visitor_id, c.visit_date,
    c.source AS utm_source, c.medium AS utm_medium, c.campaign AS utm_campaign,
    l.lead_id, l.created_at, l.amount, l.closing_reason, l.status_id
FROM clicks AS c
LEFT JOIN leads AS l
    ON c.visitor_id = l.visitor_id AND c.visit_date <= l.created_at
ORDER BY
    l.amount DESC NULLS LAST,
    c.visit_date ASC NULLS LAST, c.source ASC NULLS LAST, c.medium ASC NULLS LAST,
    c.campaign ASC NULLS LAST, c.visitor_id ASC NULLS LAST, l.lead_id ASC NULLS LAST,
    l.created_at ASC NULLS LAST
LIMIT 10
