-- Each visitor's full path of campaigns in visit order, with lead and purchase flags.
WITH paths AS (
    SELECT visitor_id,
           list(coalesce(source, 'null') || ' / ' || coalesce(medium, 'null') || ' / ' || coalesce(campaign, 'null')
                ORDER BY visit_date, source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST) AS path
    FROM sessions
    WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL
    GROUP BY visitor_id
)
SELECT v.visitor_id, coalesce(p.path, []::VARCHAR[]) AS path, v.visits, v.has_lead, v.purchased
FROM ({visitor_paths}) v
LEFT JOIN paths p USING (visitor_id)
