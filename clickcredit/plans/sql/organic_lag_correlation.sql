-- Correlation of daily organic visitors with total spend 0 to 7 calendar days earlier.
WITH o AS (
    SELECT CAST(visit_date AS DATE) AS d, count(DISTINCT visitor_id) AS organic
    FROM sessions WHERE medium = 'organic' AND visit_date IS NOT NULL GROUP BY 1
),
s AS (SELECT CAST(campaign_date AS DATE) AS d, sum(daily_spent) AS spent FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads) GROUP BY 1),
lags AS (SELECT CAST(range AS INTEGER) AS lag FROM range(0, 8)),
p AS (
    SELECT lags.lag, o.organic, s.spent
    FROM lags JOIN o ON true JOIN s ON s.d = o.d - lags.lag
)
SELECT lags.lag, CAST(count(p.lag) AS BIGINT) AS pairs,
    CASE WHEN count(p.lag) >= 2 THEN CASE WHEN regr_sxy(p.organic, p.spent) / nullif(sqrt(regr_sxx(p.organic, p.spent) * regr_syy(p.organic, p.spent)), 0) IS NOT NULL THEN greatest(-1.0, least(1.0, regr_sxy(p.organic, p.spent) / nullif(sqrt(regr_sxx(p.organic, p.spent) * regr_syy(p.organic, p.spent)), 0))) END END AS corr
FROM lags LEFT JOIN p ON p.lag = lags.lag
GROUP BY lags.lag
