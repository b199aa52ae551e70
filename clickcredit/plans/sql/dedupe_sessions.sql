-- Distinct visits over all seven columns with how many rows repeat each.
SELECT visitor_id, visit_date, landing_page, source, medium, campaign, content, CAST(count(*) AS BIGINT) AS repeats
FROM sessions
GROUP BY ALL
