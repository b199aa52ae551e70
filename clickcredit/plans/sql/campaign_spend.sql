-- Ad spend per day and campaign tags over both feeds, repeated rows counted.
SELECT
    CAST(campaign_date AS DATE) AS campaign_day, utm_source, utm_medium, utm_campaign,
    CAST(sum(daily_spent) AS BIGINT) AS spent
FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads)
GROUP BY ALL
