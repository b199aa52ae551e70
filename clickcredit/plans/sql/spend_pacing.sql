-- Month-to-date spend per source and campaign each day.
WITH d AS (
    SELECT CAST(campaign_date AS DATE) AS day, utm_source, utm_campaign, sum(daily_spent) AS spent
    FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads) GROUP BY ALL
)
SELECT day, utm_source, utm_campaign, CAST(spent AS BIGINT) AS spent,
    CAST(sum(spent) OVER (PARTITION BY utm_source, utm_campaign, date_trunc('month', day) ORDER BY day) AS BIGINT) AS month_to_date,
    CAST(sum(spent) OVER (PARTITION BY utm_source, utm_campaign, date_trunc('month', day)) AS BIGINT) AS month_total,
    CAST(sum(spent) OVER (PARTITION BY utm_source, utm_campaign, date_trunc('month', day) ORDER BY day) AS DOUBLE)
        / nullif(sum(spent) OVER (PARTITION BY utm_source, utm_campaign, date_trunc('month', day)), 0) AS pace
FROM d
