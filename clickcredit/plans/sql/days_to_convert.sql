-- Rounded mean delay of the 90th of 100 equal-count buckets of leads (leads without an id form one).
WITH pairs AS (
    SELECT l.lead_id, l.visitor_id, l.created_at, s.visit_date
    FROM leads AS l
    JOIN sessions AS s ON l.visitor_id = s.visitor_id AND s.visit_date <= l.created_at
),
ranked AS (
    SELECT
        created_at, visit_date,
        row_number() OVER (PARTITION BY lead_id ORDER BY visit_date, created_at, visitor_id) AS pick
    FROM pairs
),
delays AS (
    SELECT date_diff('day', CAST(visit_date AS DATE), CAST(created_at AS DATE)) AS day_dif
    FROM ranked
    WHERE pick = 1
),
buckets AS (
    SELECT day_dif, ntile(100) OVER (ORDER BY day_dif) AS bucket FROM delays
)
SELECT CAST(round(avg(day_dif)) AS DOUBLE) AS days
FROM buckets
WHERE bucket = 90
