-- Leads cut into 100 equal-count buckets by delay from first visit.
WITH pairs AS (
    SELECT l.lead_id, l.created_at, s.visit_date
    FROM leads AS l
    JOIN sessions AS s ON l.visitor_id = s.visitor_id AND s.visit_date <= l.created_at
    WHERE l.lead_id IS NOT NULL
),
firsts AS (
    SELECT
        lead_id,
        date_diff('day', CAST(min(visit_date) AS DATE), CAST(min(created_at) AS DATE)) AS day_dif
    FROM pairs
    GROUP BY lead_id
),
buckets AS (
    SELECT day_dif, ntile(100) OVER (ORDER BY day_dif) AS bucket FROM firsts
)
SELECT
    CAST(bucket AS INTEGER) AS bucket,
    CAST(count(*) AS BIGINT) AS leads,
    CAST(min(day_dif) AS BIGINT) AS min_day_dif,
    CAST(max(day_dif) AS BIGINT) AS max_day_dif,
    CAST(avg(day_dif) AS DOUBLE) AS mean_day_dif
FROM buckets
GROUP BY bucket
