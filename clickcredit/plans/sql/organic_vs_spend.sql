-- Daily organic visitors beside same-day and row-lagged vk and yandex spend.
WITH organic AS (
    SELECT CAST(visit_date AS DATE) AS cam_date, count(DISTINCT visitor_id) AS organic_sessions
    FROM sessions
    WHERE medium = 'organic'
    GROUP BY 1
),
spend AS (
    SELECT
        CAST(campaign_date AS DATE) AS spend_date,
        sum(CASE WHEN utm_source = 'vk' THEN daily_spent ELSE 0 END) AS vk,
        sum(CASE WHEN utm_source = 'yandex' THEN daily_spent ELSE 0 END) AS ya
    FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads)
    GROUP BY 1
)
SELECT
    o.cam_date,
    CAST(o.organic_sessions AS BIGINT) AS organic_sessions,
    CAST(coalesce(s.vk, 0) AS BIGINT) AS vk_spent,
    CAST(coalesce(s.ya, 0) AS BIGINT) AS ya_spent,
    CAST(lag(s.vk, 1) OVER w AS BIGINT) AS vk_lag_1,
    CAST(lag(s.ya, 1) OVER w AS BIGINT) AS ya_lag_1,
    CAST(lag(s.vk, 2) OVER w AS BIGINT) AS vk_lag_2,
    CAST(lag(s.ya, 2) OVER w AS BIGINT) AS ya_lag_2
FROM organic AS o
LEFT JOIN spend AS s ON o.cam_date = s.spend_date
WINDOW w AS (ORDER BY s.spend_date ASC NULLS LAST, o.cam_date ASC NULLS LAST)
ORDER BY o.cam_date ASC NULLS LAST
