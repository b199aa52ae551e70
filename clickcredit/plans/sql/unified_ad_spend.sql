-- Both ad feeds in one table, tagged by platform.
SELECT 'vk' AS platform, ad_id, campaign_id, campaign_name, utm_source, utm_medium, utm_campaign, utm_content,
       campaign_date, CAST(campaign_date AS DATE) AS campaign_day, daily_spent
FROM vk_ads
UNION ALL
SELECT 'ya' AS platform, ad_id, campaign_id, campaign_name, utm_source, utm_medium, utm_campaign, utm_content,
       campaign_date, CAST(campaign_date AS DATE) AS campaign_day, daily_spent
FROM ya_ads
