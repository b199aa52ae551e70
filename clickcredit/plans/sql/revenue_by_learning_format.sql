-- Leads, purchases, revenue and average deal per product format.
WITH l AS (SELECT DISTINCT * FROM leads WHERE lead_id IS NOT NULL)
SELECT learning_format, CAST(count(*) AS BIGINT) AS leads,
    CAST(count(*) FILTER (WHERE (coalesce(status_id = 142, false) OR coalesce(closing_reason = 'Успешно реализовано', false))) AS BIGINT) AS purchases,
    CAST(coalesce(sum(coalesce(amount, 0)) FILTER (WHERE (coalesce(status_id = 142, false) OR coalesce(closing_reason = 'Успешно реализовано', false))), 0) AS BIGINT) AS revenue,
    coalesce(sum(coalesce(amount, 0)) FILTER (WHERE (coalesce(status_id = 142, false) OR coalesce(closing_reason = 'Успешно реализовано', false))), 0) / nullif(count(*) FILTER (WHERE (coalesce(status_id = 142, false) OR coalesce(closing_reason = 'Успешно реализовано', false))), 0) AS avg_check,
    CAST(count(*) FILTER (WHERE status_id NOT IN (142, 143)) AS BIGINT) AS open_leads
FROM l GROUP BY 1
