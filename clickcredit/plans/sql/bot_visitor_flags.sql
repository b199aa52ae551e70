-- Visitor ids with more than 50 visits on one day.
WITH daily AS (
    SELECT visitor_id, CAST(visit_date AS DATE) AS d, count(*) AS n
    FROM sessions WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL
    GROUP BY 1, 2
),
flagged AS (
    SELECT visitor_id, max(n) AS max_daily_visits, count(*) AS active_days FROM daily GROUP BY 1 HAVING max(n) > 50
)
SELECT
    f.visitor_id, CAST(f.max_daily_visits AS BIGINT) AS max_daily_visits, CAST(f.active_days AS BIGINT) AS active_days,
    CAST(count(*) AS BIGINT) AS total_visits,
    CAST(count(*) FILTER (WHERE s.medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')) AS BIGINT) AS paid_visits
FROM flagged AS f JOIN sessions AS s ON s.visitor_id = f.visitor_id
GROUP BY f.visitor_id, f.max_daily_visits, f.active_days
