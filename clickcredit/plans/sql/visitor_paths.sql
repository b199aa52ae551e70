-- Each visitor's full channel path in visit order, with lead and purchase flags.
WITH visits AS (
    SELECT visitor_id, visit_date, source, medium, campaign,
           coalesce(source, 'null') || ' / ' || coalesce(medium, 'null') AS channel
    FROM sessions
    WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL
), paths AS (
    SELECT visitor_id,
           list(channel ORDER BY visit_date, source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST) AS path
    FROM visits
    GROUP BY visitor_id
), outcomes AS (
    SELECT visitor_id,
           bool_or(coalesce(status_id = 142, false) OR coalesce(closing_reason = 'Успешно реализовано', false)) AS purchased
    FROM leads
    WHERE visitor_id IS NOT NULL
    GROUP BY visitor_id
)
SELECT v.visitor_id,
       coalesce(p.path, []::VARCHAR[]) AS path,
       CAST(coalesce(len(p.path), 0) AS BIGINT) AS visits,
       o.visitor_id IS NOT NULL AS has_lead,
       coalesce(o.purchased, false) AS purchased
FROM (SELECT DISTINCT visitor_id FROM sessions WHERE visitor_id IS NOT NULL) v
LEFT JOIN paths p USING (visitor_id)
LEFT JOIN outcomes o USING (visitor_id)
