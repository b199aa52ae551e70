-- Each visitor's last paid click: latest paid visit, NULL time first, ties to the smallest tags.
WITH ranked AS (
    SELECT
        visitor_id, visit_date, source, medium, campaign,
        row_number() OVER (
            PARTITION BY visitor_id
            ORDER BY visit_date DESC NULLS FIRST,
                     source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST
        ) AS pick
    FROM sessions
    WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
)
SELECT visitor_id, visit_date, source AS utm_source, medium AS utm_medium, campaign AS utm_campaign
FROM ranked
WHERE pick = 1
