-- Least-squares fit of daily visits with a campaign's tags on its daily spend.
WITH x AS (
    SELECT CAST(campaign_date AS DATE) AS d, utm_source, utm_medium, utm_campaign, sum(daily_spent) AS x
    FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads)
    WHERE campaign_date IS NOT NULL AND utm_source IS NOT NULL AND utm_medium IS NOT NULL AND utm_campaign IS NOT NULL
    GROUP BY ALL
),
y AS (
    SELECT CAST(visit_date AS DATE) AS d, source AS utm_source, medium AS utm_medium, campaign AS utm_campaign, count(*) AS y
    FROM sessions GROUP BY ALL
),
p AS (
    SELECT x.utm_source, x.utm_medium, x.utm_campaign, CAST(x.x AS DOUBLE) AS x, CAST(coalesce(y.y, 0) AS DOUBLE) AS y
    FROM x LEFT JOIN y
        ON x.d = y.d AND x.utm_source = y.utm_source AND x.utm_medium = y.utm_medium AND x.utm_campaign = y.utm_campaign
),
f AS (
    SELECT utm_source, utm_medium, utm_campaign, count(*) AS days,
           regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy, avg(x) AS mx, avg(y) AS my
    FROM p GROUP BY ALL
)
SELECT utm_source, utm_medium, utm_campaign, CAST(days AS BIGINT) AS days,
    CASE WHEN days >= 3 AND sxx > 0 THEN sxy / sxx END AS slope,
    CASE WHEN days >= 3 AND sxx > 0 THEN my - (sxy / sxx) * mx END AS intercept,
    CASE WHEN days >= 3 AND sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2
FROM f
