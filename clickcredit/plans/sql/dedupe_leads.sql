-- One row per lead id with its columns and number of copies.
SELECT
    lead_id, max(visitor_id) AS visitor_id, max(amount) AS amount, max(created_at) AS created_at,
    max(closing_reason) AS closing_reason, max(status_id) AS status_id, max(learning_format) AS learning_format,
    CAST(count(*) AS BIGINT) AS copies
FROM leads
GROUP BY lead_id
