-- Each lead row with its purchase, paying and open flags.
SELECT
    lead_id, visitor_id, created_at, amount, status_id, closing_reason,
    (coalesce(status_id = 142, false) OR coalesce(closing_reason = 'Успешно реализовано', false)) AS is_purchase,
    coalesce(amount <> 0, false) AS is_paying,
    coalesce(status_id NOT IN (142, 143), false) AS is_open
FROM leads
