-- Visitors with two or more distinct leads.
WITH l AS (SELECT DISTINCT * FROM leads WHERE lead_id IS NOT NULL AND visitor_id IS NOT NULL)
SELECT visitor_id, CAST(count(*) AS BIGINT) AS leads,
    CAST(count(*) FILTER (WHERE (coalesce(status_id = 142, false) OR coalesce(closing_reason = 'Успешно реализовано', false))) AS BIGINT) AS purchases,
    CAST(coalesce(sum(coalesce(amount, 0)) FILTER (WHERE (coalesce(status_id = 142, false) OR coalesce(closing_reason = 'Успешно реализовано', false))), 0) AS BIGINT) AS revenue,
    min(created_at) AS first_lead_at, max(created_at) AS last_lead_at
FROM l GROUP BY 1 HAVING count(*) >= 2
