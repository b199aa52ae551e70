-- Visits, visitors and the leads that followed a visit, per landing page.
WITH s AS (SELECT *, split_part(landing_page, '?', 1) AS page FROM sessions),
traffic AS (SELECT page, count(*) AS visits, count(DISTINCT visitor_id) AS visitors FROM s GROUP BY 1),
q AS (
    SELECT DISTINCT s.page, l.lead_id,
        (coalesce(l.status_id = 142, false) OR coalesce(l.closing_reason = 'Успешно реализовано', false)) AS bought
    FROM leads AS l JOIN s ON s.visitor_id = l.visitor_id AND s.visit_date <= l.created_at
    WHERE l.lead_id IS NOT NULL
),
o AS (SELECT page, count(DISTINCT lead_id) AS leads, count(DISTINCT lead_id) FILTER (WHERE bought) AS purchases FROM q GROUP BY 1)
SELECT t.page, CAST(t.visits AS BIGINT) AS visits, CAST(t.visitors AS BIGINT) AS visitors,
    CAST(coalesce(o.leads, 0) AS BIGINT) AS leads, CAST(coalesce(o.purchases, 0) AS BIGINT) AS purchases
FROM traffic AS t LEFT JOIN o USING (page)
