-- Leads, purchases and revenue credited to the campaign of each lead's first earlier visit.
WITH pairs AS (
    SELECT l.lead_id, l.amount, l.status_id, l.closing_reason, s.visit_date, s.source, s.medium, s.campaign,
        row_number() OVER (
            PARTITION BY l.lead_id
            ORDER BY s.visit_date, s.source ASC NULLS LAST, s.medium ASC NULLS LAST, s.campaign ASC NULLS LAST
        ) AS pick
    FROM leads AS l
    JOIN sessions AS s ON l.visitor_id = s.visitor_id AND s.visit_date <= l.created_at
    WHERE l.lead_id IS NOT NULL
),
firsts AS (SELECT * FROM pairs WHERE pick = 1)
SELECT source AS utm_source, medium AS utm_medium, campaign AS utm_campaign,
    CAST(count(*) AS BIGINT) AS leads,
    CAST(count(*) FILTER (WHERE (coalesce(status_id = 142, false) OR coalesce(closing_reason = 'Успешно реализовано', false))) AS BIGINT) AS purchases,
    CAST(coalesce(sum(coalesce(amount, 0)) FILTER (WHERE (coalesce(status_id = 142, false) OR coalesce(closing_reason = 'Успешно реализовано', false))), 0) AS BIGINT) AS revenue
FROM firsts GROUP BY ALL
