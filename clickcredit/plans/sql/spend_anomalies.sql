-- Campaign days whose spend departs from the previous seven days by more than three deviations.
WITH d AS (
    SELECT CAST(campaign_date AS DATE) AS day, utm_source, utm_campaign, sum(daily_spent) AS spent
    FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads) GROUP BY ALL
),
w AS (
    SELECT a.day, a.utm_source, a.utm_campaign, a.spent,
        coalesce(sum(b.spent), 0) AS s, coalesce(sum(b.spent * b.spent), 0) AS q
    FROM d AS a
    LEFT JOIN d AS b
        ON a.utm_source IS NOT DISTINCT FROM b.utm_source AND a.utm_campaign IS NOT DISTINCT FROM b.utm_campaign
        AND b.day >= a.day - 7 AND b.day <= a.day - 1
    GROUP BY 1, 2, 3, 4
)
SELECT day, utm_source, utm_campaign, CAST(spent AS BIGINT) AS spent, s / 7.0 AS mean_7d,
       sqrt(CAST(7 * q - s * s AS DOUBLE)) / 7 AS std_7d
FROM w
WHERE 7 * q - s * s > 0 AND (7 * spent - s) * (7 * spent - s) > 9 * (7 * q - s * s)
