-- Each purchase with its visitor's latest click id at or before it.
WITH clicks AS (
    SELECT visitor_id, visit_date,
           regexp_extract(regexp_extract(landing_page, '^[^?]*\?([^#]*)', 1), '(?:^|&)yclid=([^&]+)', 1) AS yclid
    FROM sessions
),
purchases AS (
    SELECT DISTINCT lead_id, visitor_id, created_at, coalesce(amount, 0) AS revenue
    FROM leads
    WHERE status_id = 142 OR closing_reason = 'Успешно реализовано'
)
SELECT p.lead_id, c.yclid, p.created_at AS conversion_time, p.revenue
FROM purchases p
JOIN clicks c ON c.visitor_id = p.visitor_id AND c.visit_date <= p.created_at AND c.yclid <> ''
QUALIFY row_number() OVER (PARTITION BY p.lead_id ORDER BY c.visit_date DESC, c.yclid) = 1
