-- Spend keys with no visit carrying the same tags on that day.
WITH k AS (
    SELECT CAST(campaign_date AS DATE) AS campaign_day, utm_source, utm_medium, utm_campaign, sum(daily_spent) AS spent
    FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads) GROUP BY ALL
)
SELECT campaign_day, utm_source, utm_medium, utm_campaign, CAST(spent AS BIGINT) AS spent
FROM k
WHERE spent <> 0 AND campaign_day IS NOT NULL AND utm_source IS NOT NULL AND utm_medium IS NOT NULL AND utm_campaign IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM sessions AS s
    WHERE CAST(s.visit_date AS DATE) = k.campaign_day AND s.source = k.utm_source
      AND s.medium = k.utm_medium AND s.campaign = k.utm_campaign
  )
