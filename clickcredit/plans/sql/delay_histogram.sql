-- Leads per whole-day delay from the visitor's first visit to the lead.
WITH pairs AS (
    SELECT l.lead_id, l.created_at, s.visit_date
    FROM leads AS l
    JOIN sessions AS s ON l.visitor_id = s.visitor_id AND s.visit_date <= l.created_at
    WHERE l.lead_id IS NOT NULL
),
firsts AS (
    SELECT lead_id, min(created_at) AS created_at, min(visit_date) AS visit_date FROM pairs GROUP BY lead_id
)
SELECT
    CAST(date_diff('day', CAST(visit_date AS DATE), CAST(created_at AS DATE)) AS BIGINT) AS day_dif,
    CAST(count(*) AS BIGINT) AS leads
FROM firsts
GROUP BY 1
