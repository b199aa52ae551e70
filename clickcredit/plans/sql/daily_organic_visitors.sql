-- Distinct organic visitors per day.
SELECT CAST(visit_date AS DATE) AS cam_date, CAST(count(DISTINCT visitor_id) AS BIGINT) AS organic_sessions
FROM sessions
WHERE medium = 'organic'
GROUP BY 1
