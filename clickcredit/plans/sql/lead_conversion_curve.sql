-- Kaplan-Meier share of each source's visitors who become leads within so many days.
WITH starts AS (
    SELECT visitor_id, visit_date, source AS utm_source
    FROM sessions
    WHERE visit_date IS NOT NULL AND visitor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY visit_date, source) = 1
),
durations AS (
    SELECT utm_source, count(l.created_at) > 0 AS converts,
           coalesce(min(l.created_at)::DATE, (SELECT max(created_at)::DATE FROM leads)) - any_value(s.visit_date)::DATE AS day_dif
    FROM starts s
    LEFT JOIN leads l ON l.visitor_id = s.visitor_id AND l.created_at >= s.visit_date
    WHERE s.visit_date::DATE <= (SELECT max(created_at)::DATE FROM leads)
    GROUP BY s.visitor_id, utm_source
),
steps AS (
    SELECT d.utm_source, d.day_dif, count(*) AS converted,
           (SELECT count(*) FROM durations o WHERE o.utm_source = d.utm_source AND o.day_dif >= d.day_dif) AS at_risk
    FROM durations d
    WHERE converts
    GROUP BY d.utm_source, d.day_dif
)
SELECT utm_source, day_dif, at_risk, converted,
       1 - (SELECT product(1 - o.converted / o.at_risk) FROM steps o WHERE o.utm_source = s.utm_source AND o.day_dif <= s.day_dif) AS share_converted
FROM steps s
