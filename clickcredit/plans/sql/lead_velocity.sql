-- Daily leads and purchases on the full lead calendar with a seven-day moving mean.
WITH l AS (SELECT DISTINCT lead_id, created_at, status_id, closing_reason FROM leads WHERE lead_id IS NOT NULL AND created_at IS NOT NULL),
d AS (SELECT CAST(created_at AS DATE) AS day, count(*) AS leads, count(*) FILTER (WHERE (coalesce(status_id = 142, false) OR coalesce(closing_reason = 'Успешно реализовано', false))) AS purchases FROM l GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
f AS (SELECT cal.day, coalesce(d.leads, 0) AS leads, coalesce(d.purchases, 0) AS purchases FROM cal LEFT JOIN d USING (day))
SELECT day AS lead_day, CAST(leads AS BIGINT) AS leads, CAST(purchases AS BIGINT) AS purchases,
    sum(leads) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS leads_7d_avg
FROM f
