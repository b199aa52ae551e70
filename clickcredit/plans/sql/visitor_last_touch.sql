-- Each visitor's funnel touch: the last paid visit, else the last visit of any kind.
WITH ranked AS (
    SELECT
        visitor_id, visit_date, source, medium, campaign,
        coalesce(medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social'), false) AS is_paid,
        row_number() OVER (
            PARTITION BY visitor_id
            ORDER BY coalesce(medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social'), false) DESC,
                     visit_date DESC NULLS FIRST,
                     source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST
        ) AS pick
    FROM sessions
)
SELECT visitor_id, visit_date, source AS utm_source, medium AS utm_medium, campaign AS utm_campaign, is_paid
FROM ranked
WHERE pick = 1
