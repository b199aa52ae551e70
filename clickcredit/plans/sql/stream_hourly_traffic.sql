-- Visits, distinct visitors and paid visits per clock hour.
SELECT date_trunc('hour', visit_date) AS window_start, date_trunc('hour', visit_date) + INTERVAL 1 HOUR AS window_end,
    CAST(count(*) AS BIGINT) AS visits, CAST(count(DISTINCT visitor_id) AS BIGINT) AS visitors,
    CAST(count(*) FILTER (WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')) AS BIGINT) AS paid_visits
FROM sessions WHERE visit_date IS NOT NULL GROUP BY 1, 2
