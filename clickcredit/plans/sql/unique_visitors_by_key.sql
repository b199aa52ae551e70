-- Distinct visitors and visit rows per day and raw UTM.
SELECT
    CAST(visit_date AS DATE) AS visit_day,
    source AS utm_source, medium AS utm_medium, campaign AS utm_campaign,
    CAST(count(DISTINCT visitor_id) AS BIGINT) AS visitors,
    CAST(count(*) AS BIGINT) AS visits
FROM sessions
GROUP BY ALL
