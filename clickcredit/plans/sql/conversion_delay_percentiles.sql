-- Nearest-rank median and 90th percentile of days to convert per source of the first visit.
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
firsts AS (SELECT * FROM pairs WHERE pick = 1),
d AS (
    SELECT f.source AS utm_source, date_diff('day', CAST(f.visit_date AS DATE), CAST(l.created_at AS DATE)) AS day_dif
    FROM firsts AS f JOIN (SELECT DISTINCT lead_id, created_at FROM leads) AS l USING (lead_id)
)
SELECT utm_source, CAST(count(*) AS BIGINT) AS leads,
    CAST(quantile_disc(day_dif, 0.5) AS BIGINT) AS p50_days,
    CAST(quantile_disc(day_dif, 0.9) AS BIGINT) AS p90_days,
    CAST(max(day_dif) AS BIGINT) AS max_days
FROM d GROUP BY 1
