-- The fifteen best click days and campaigns by attributed revenue.
SELECT *
FROM (
{campaign_daily}
)
ORDER BY
    revenue DESC NULLS LAST, visit_date NULLS LAST, visitors_count DESC NULLS LAST,
    utm_source NULLS LAST, utm_medium NULLS LAST, utm_campaign NULLS LAST
LIMIT 15
