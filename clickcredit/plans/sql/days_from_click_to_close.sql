-- Won deals and the mean delay of the 90th of 100 buckets from first ad click to closing.
WITH deals AS (
    SELECT l.lead_id, max(c.closed_at)::DATE - min(s.visit_date)::DATE AS day_dif
    FROM leads l
    JOIN sessions s ON s.visitor_id = l.visitor_id AND s.visit_date <= l.created_at
        AND s.medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
    JOIN lead_closings c ON c.lead_id = l.lead_id
    WHERE l.status_id = 142 OR l.closing_reason = 'Успешно реализовано'
    GROUP BY l.lead_id
    HAVING max(c.closed_at) >= min(s.visit_date)
),
buckets AS (SELECT day_dif, ntile(100) OVER (ORDER BY day_dif) AS bucket FROM deals)
SELECT count(*) AS deals, round(avg(day_dif) FILTER (bucket = 90))::DOUBLE AS days
FROM buckets
