-- Distinct leads, purchases and revenue per creation day.
WITH l AS (SELECT DISTINCT lead_id, created_at, amount, status_id, closing_reason FROM leads
           WHERE lead_id IS NOT NULL AND created_at IS NOT NULL)
SELECT CAST(created_at AS DATE) AS lead_day, CAST(count(*) AS BIGINT) AS leads,
    CAST(count(*) FILTER (WHERE (coalesce(status_id = 142, false) OR coalesce(closing_reason = 'Успешно реализовано', false))) AS BIGINT) AS purchases,
    CAST(coalesce(sum(coalesce(amount, 0)) FILTER (WHERE (coalesce(status_id = 142, false) OR coalesce(closing_reason = 'Успешно реализовано', false))), 0) AS BIGINT) AS revenue
FROM l GROUP BY 1
