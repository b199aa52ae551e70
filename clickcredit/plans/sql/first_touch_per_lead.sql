-- Each lead with its visitor's earliest visit at or before it, and the calendar days between.
WITH pairs AS (
    SELECT l.lead_id, l.visitor_id, l.created_at, s.visit_date
    FROM leads AS l
    JOIN sessions AS s ON l.visitor_id = s.visitor_id AND s.visit_date <= l.created_at
    WHERE l.lead_id IS NOT NULL
),
firsts AS (
    SELECT lead_id, min(visitor_id) AS visitor_id, min(created_at) AS created_at, min(visit_date) AS visit_date
    FROM pairs
    GROUP BY lead_id
)
SELECT
    lead_id, visitor_id, created_at, visit_date,
    CAST(created_at AS DATE) AS lead_day, CAST(visit_date AS DATE) AS visit_day,
    CAST(date_diff('day', CAST(visit_date AS DATE), CAST(created_at AS DATE)) AS BIGINT) AS day_dif
FROM firsts
