-- Ad spend per day and source over both feeds.
SELECT CAST(campaign_date AS DATE) AS cam_date, utm_source, CAST(sum(daily_spent) AS BIGINT) AS spent
FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads)
GROUP BY ALL
