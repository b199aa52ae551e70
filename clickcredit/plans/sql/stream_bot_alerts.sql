-- Visitor-days past fifty visits, with their total visits.
SELECT visitor_id, CAST(visit_date AS DATE) AS visit_day, CAST(count(*) AS BIGINT) AS visits_at_end
FROM sessions WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 50
