-- Visits by ISO weekday and hour of day.
SELECT
    CAST(isodow(visit_date) AS INTEGER) AS weekday, CAST(hour(visit_date) AS INTEGER) AS hour,
    CAST(count(*) AS BIGINT) AS visits,
    CAST(count(DISTINCT visitor_id) AS BIGINT) AS visitors,
    CAST(count(*) FILTER (WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')) AS BIGINT) AS paid_visits
FROM sessions
WHERE visit_date IS NOT NULL
GROUP BY 1, 2
