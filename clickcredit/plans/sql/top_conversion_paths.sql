-- The twenty most common collapsed channel paths among visitors with a lead.
WITH visits AS (
    SELECT visitor_id, visit_date, source, medium, campaign,
           coalesce(source, 'null') || ' / ' || coalesce(medium, 'null') AS channel
    FROM sessions
    WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL
), ordered AS (
    SELECT visitor_id, channel,
           lag(channel) OVER (PARTITION BY visitor_id
                              ORDER BY visit_date, source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST) AS prev,
           visit_date, source, medium, campaign
    FROM visits
), paths AS (
    SELECT visitor_id,
           string_agg(channel, ' > ' ORDER BY visit_date, source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST) AS path_text
    FROM ordered
    WHERE prev IS NULL OR prev <> channel
    GROUP BY visitor_id
), outcomes AS (
    SELECT visitor_id,
           bool_or(coalesce(status_id = 142, false) OR coalesce(closing_reason = 'Успешно реализовано', false)) AS purchased
    FROM leads
    WHERE visitor_id IS NOT NULL
    GROUP BY visitor_id
), per_visitor AS (
    SELECT o.visitor_id, coalesce(p.path_text, '') AS path_text, o.purchased
    FROM outcomes o
    JOIN (SELECT DISTINCT visitor_id FROM sessions WHERE visitor_id IS NOT NULL) v USING (visitor_id)
    LEFT JOIN paths p USING (visitor_id)
)
SELECT path_text,
       CAST(count(*) AS BIGINT) AS visitors,
       CAST(count(*) FILTER (WHERE purchased) AS BIGINT) AS purchasers,
       count(*) FILTER (WHERE purchased) / count(*) AS purchase_rate
FROM per_visitor
GROUP BY path_text
ORDER BY visitors DESC, path_text ASC
LIMIT 20
