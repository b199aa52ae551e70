-- Weekly retention of first-visit cohorts.
WITH v AS (
    SELECT visitor_id, CAST(date_trunc('week', visit_date) AS DATE) AS w FROM sessions
    WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL
),
c AS (SELECT visitor_id, min(w) AS cohort_week FROM v GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1),
active AS (
    SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, v.w) / 7 AS INTEGER) AS week_offset,
           count(DISTINCT v.visitor_id) AS active_visitors
    FROM v JOIN c USING (visitor_id)
    GROUP BY 1, 2
)
SELECT a.cohort_week, a.week_offset, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(a.active_visitors AS BIGINT) AS active_visitors, a.active_visitors / s.cohort_size AS retention
FROM active AS a JOIN sizes AS s USING (cohort_week)
