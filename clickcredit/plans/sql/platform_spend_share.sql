-- Daily spend of each feed and the vk feed's share.
WITH t AS (
    SELECT CAST(campaign_date AS DATE) AS d, daily_spent AS v, 0 AS y FROM vk_ads
    UNION ALL
    SELECT CAST(campaign_date AS DATE), 0, daily_spent FROM ya_ads
)
SELECT d AS cam_date, CAST(sum(v) AS BIGINT) AS vk_spent, CAST(sum(y) AS BIGINT) AS ya_spent,
       CAST(sum(v) AS DOUBLE) / nullif(sum(v) + sum(y), 0) AS vk_share
FROM t GROUP BY 1
