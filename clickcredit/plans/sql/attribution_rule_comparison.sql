-- Distinct leads per campaign under last paid click, funnel touch and first touch.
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
pairs AS (
    SELECT l.lead_id, l.amount, l.status_id, l.closing_reason, s.visit_date, s.source, s.medium, s.campaign,
        row_number() OVER (
            PARTITION BY l.lead_id
            ORDER BY s.visit_date, s.source ASC NULLS LAST, s.medium ASC NULLS LAST, s.campaign ASC NULLS LAST
        ) AS pick
    FROM leads AS l
    JOIN sessions AS s ON l.visitor_id = s.visitor_id AND s.visit_date <= l.created_at
    WHERE l.lead_id IS NOT NULL
),
firsts AS (SELECT * FROM pairs WHERE pick = 1),
touch AS (
    SELECT visitor_id, source, medium, campaign,
        row_number() OVER (
            PARTITION BY visitor_id
            ORDER BY coalesce(medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social'), false) DESC, visit_date DESC NULLS FIRST,
                     source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST
        ) AS pick
    FROM sessions
),
credits AS (
    SELECT DISTINCT utm_source, utm_medium, utm_campaign, lead_id, 'last_paid' AS rule FROM attributed WHERE lead_id IS NOT NULL
    UNION
    SELECT DISTINCT t.source, t.medium, t.campaign, l.lead_id, 'last_touch'
    FROM leads AS l JOIN touch AS t ON l.visitor_id = t.visitor_id AND t.pick = 1 WHERE l.lead_id IS NOT NULL
    UNION
    SELECT DISTINCT source, medium, campaign, lead_id, 'first_touch' FROM firsts
)
SELECT utm_source, utm_medium, utm_campaign,
    CAST(count(DISTINCT lead_id) FILTER (WHERE rule = 'last_paid') AS BIGINT) AS last_paid,
    CAST(count(DISTINCT lead_id) FILTER (WHERE rule = 'last_touch') AS BIGINT) AS last_touch,
    CAST(count(DISTINCT lead_id) FILTER (WHERE rule = 'first_touch') AS BIGINT) AS first_touch
FROM credits GROUP BY ALL
