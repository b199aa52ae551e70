-- Running count of leads by whole days since the visitor's first visit.
WITH pairs AS (
    SELECT l.lead_id, l.visitor_id, l.created_at, s.visit_date
    FROM leads AS l
    JOIN sessions AS s ON l.visitor_id = s.visitor_id AND s.visit_date <= l.created_at
),
ranked AS (
    SELECT
        lead_id, created_at, visit_date,
        row_number() OVER (PARTITION BY lead_id ORDER BY visit_date, created_at, visitor_id) AS pick
    FROM pairs
),
delays AS (
    SELECT lead_id, date_diff('day', CAST(visit_date AS DATE), CAST(created_at AS DATE)) AS day_dif
    FROM ranked
    WHERE pick = 1
)
SELECT
    CAST(day_dif AS BIGINT) AS day_dif,
    CAST(sum(count(lead_id)) OVER (ORDER BY day_dif) AS BIGINT) AS leads_cumulative
FROM delays
GROUP BY day_dif
