-- Per click day and campaign: visitors whose last paid click it was, what followed, and the day's spend.
WITH click AS (
    SELECT DISTINCT ON (visitor_id)
        visitor_id, visit_date AS clicked_at, CAST(visit_date AS DATE) AS visit_date,
        source AS utm_source, medium AS utm_medium, campaign AS utm_campaign
    FROM sessions
    WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
    ORDER BY
        visitor_id, clicked_at DESC NULLS FIRST,
        utm_source NULLS LAST, utm_medium NULLS LAST, utm_campaign NULLS LAST
),
deal AS (
    SELECT
        visitor_id, lead_id, created_at,
        status_id IS NOT DISTINCT FROM 142
            OR closing_reason IS NOT DISTINCT FROM 'Успешно реализовано' AS won,
        amount
    FROM leads
),
spend AS (
    SELECT
        CAST(campaign_date AS DATE) AS visit_date, utm_source, utm_medium, utm_campaign,
        CAST(sum(daily_spent) AS BIGINT) AS total_cost
    FROM (FROM vk_ads UNION ALL FROM ya_ads)
    GROUP BY ALL
),
campaign AS (
    SELECT
        visit_date, count(click.visitor_id) AS visitors_count, utm_source, utm_medium, utm_campaign,
        count(lead_id) AS leads, count(*) FILTER (WHERE won) AS purchases,
        CAST(sum(amount) FILTER (WHERE won) AS BIGINT) AS earned,
        -- A group with a missing day or tag has visitors only: nothing can be matched to it.
        bool_and((visit_date IS NOT NULL) AND (utm_source IS NOT NULL) AND (utm_campaign IS NOT NULL)) AS complete
    FROM click
    LEFT JOIN deal ON deal.visitor_id = click.visitor_id AND created_at >= clicked_at
    GROUP BY ALL
)
SELECT
    visit_date, visitors_count, utm_source, utm_medium, utm_campaign, total_cost,
    CASE WHEN complete THEN leads END AS leads_count,
    CASE WHEN complete THEN purchases END AS purchases_count,
    CASE WHEN complete THEN earned END AS revenue
FROM campaign
LEFT JOIN spend USING (visit_date, utm_source, utm_medium, utm_campaign)
