-- The last-paid-click report computed anew on what was known at the end of each month.
WITH months AS (SELECT DISTINCT date_trunc('month', created_at)::DATE AS as_of_month FROM leads),
ranked AS (
    SELECT as_of_month, visitor_id, visit_date, source,
           row_number() OVER (
               PARTITION BY as_of_month, visitor_id
               ORDER BY visit_date DESC, source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST
           ) AS pick
    FROM months
    JOIN sessions ON visit_date < as_of_month + INTERVAL 1 MONTH
    WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
),
credited AS (
    SELECT DISTINCT as_of_month, date_trunc('month', visit_date)::DATE AS click_month, source AS utm_source, lead_id, amount,
           coalesce(status_id = 142, false) OR coalesce(closing_reason = 'Успешно реализовано', false) AS purchase
    FROM ranked r
    JOIN leads l ON l.visitor_id = r.visitor_id AND created_at >= visit_date AND created_at < as_of_month + INTERVAL 1 MONTH
    WHERE pick = 1
)
SELECT as_of_month, click_month, utm_source, count(*) AS leads, count(*) FILTER (purchase) AS purchases,
       coalesce(sum(amount) FILTER (purchase), 0)::BIGINT AS revenue
FROM credited
GROUP BY ALL
