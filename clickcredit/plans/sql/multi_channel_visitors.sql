-- Visitors by number of distinct channels, with lead and purchase counts.
WITH ch AS (
    SELECT visitor_id, count(*) AS channels
    FROM (SELECT DISTINCT visitor_id, source, medium FROM sessions WHERE visitor_id IS NOT NULL)
    GROUP BY 1
),
lv AS (
    SELECT visitor_id, bool_or((coalesce(status_id = 142, false) OR coalesce(closing_reason = 'Успешно реализовано', false))) AS bought FROM leads WHERE visitor_id IS NOT NULL GROUP BY 1
)
SELECT CAST(ch.channels AS BIGINT) AS channels, CAST(count(*) AS BIGINT) AS visitors,
       CAST(count(lv.visitor_id) AS BIGINT) AS lead_visitors,
       CAST(count(*) FILTER (WHERE lv.bought) AS BIGINT) AS purchasers
FROM ch LEFT JOIN lv USING (visitor_id)
GROUP BY 1
