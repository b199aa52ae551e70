-- Daily distinct visitors split into first-time and returning.
WITH v AS (
    SELECT visitor_id, CAST(visit_date AS DATE) AS d FROM sessions
    WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL
),
first AS (SELECT visitor_id, min(d) AS f FROM v GROUP BY 1)
SELECT
    v.d AS visit_day,
    CAST(count(DISTINCT v.visitor_id) AS BIGINT) AS visitors,
    CAST(count(DISTINCT v.visitor_id) FILTER (WHERE v.d = first.f) AS BIGINT) AS new_visitors,
    CAST(count(DISTINCT v.visitor_id) - count(DISTINCT v.visitor_id) FILTER (WHERE v.d = first.f) AS BIGINT) AS returning_visitors
FROM v JOIN first USING (visitor_id)
GROUP BY 1
