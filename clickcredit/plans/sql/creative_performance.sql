-- Paid visits, visitors and spend per creative with cost per visit.
WITH v AS (
    SELECT source AS utm_source, medium AS utm_medium, campaign AS utm_campaign, content AS utm_content,
           count(*) AS visits, count(DISTINCT visitor_id) AS visitors
    FROM sessions
    WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social') AND source IS NOT NULL AND campaign IS NOT NULL AND content IS NOT NULL
    GROUP BY ALL
),
s AS (
    SELECT utm_source, utm_medium, utm_campaign, utm_content, sum(daily_spent) AS spent
    FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads)
    WHERE utm_source IS NOT NULL AND utm_medium IS NOT NULL AND utm_campaign IS NOT NULL AND utm_content IS NOT NULL
    GROUP BY ALL
)
SELECT
    coalesce(v.utm_source, s.utm_source) AS utm_source, coalesce(v.utm_medium, s.utm_medium) AS utm_medium,
    coalesce(v.utm_campaign, s.utm_campaign) AS utm_campaign, coalesce(v.utm_content, s.utm_content) AS utm_content,
    CAST(coalesce(v.visits, 0) AS BIGINT) AS visits, CAST(coalesce(v.visitors, 0) AS BIGINT) AS visitors,
    CAST(coalesce(s.spent, 0) AS BIGINT) AS spent,
    CAST(coalesce(s.spent, 0) AS DOUBLE) / nullif(coalesce(v.visits, 0), 0) AS cost_per_visit
FROM v FULL JOIN s
    ON v.utm_source = s.utm_source AND v.utm_medium = s.utm_medium
    AND v.utm_campaign = s.utm_campaign AND v.utm_content = s.utm_content
