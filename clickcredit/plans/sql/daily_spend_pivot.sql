-- vk, yandex and total spend side by side per day.
SELECT
    CAST(campaign_date AS DATE) AS cam_date,
    CAST(sum(CASE WHEN utm_source = 'vk' THEN daily_spent ELSE 0 END) AS BIGINT) AS vk_spent,
    CAST(sum(CASE WHEN utm_source = 'yandex' THEN daily_spent ELSE 0 END) AS BIGINT) AS ya_spent,
    CAST(sum(daily_spent) AS BIGINT) AS total_spent
FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads)
GROUP BY 1
