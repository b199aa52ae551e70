-- Won, lost and open distinct leads per creation week.
WITH l AS (SELECT DISTINCT lead_id, created_at, amount, status_id, closing_reason FROM leads WHERE lead_id IS NOT NULL)
SELECT CAST(date_trunc('week', created_at) AS DATE) AS week,
    CAST(count(*) FILTER (WHERE status_id = 142) AS BIGINT) AS won,
    CAST(count(*) FILTER (WHERE status_id = 143) AS BIGINT) AS lost,
    CAST(count(*) FILTER (WHERE status_id NOT IN (142, 143)) AS BIGINT) AS open,
    CAST(count(*) FILTER (WHERE status_id = 143 AND closing_reason = 'Успешно реализовано') AS BIGINT) AS realized_lost,
    CAST(coalesce(sum(coalesce(amount, 0)) FILTER (WHERE status_id = 142), 0) AS BIGINT) AS amount_won
FROM l GROUP BY 1
