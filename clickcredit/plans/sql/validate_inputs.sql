-- Rows failing each load check per raw table.
WITH s AS (SELECT *, count(*) OVER (PARTITION BY visitor_id, visit_date, landing_page, source, medium, campaign, content) AS k,
                  row_number() OVER (PARTITION BY visitor_id, visit_date, landing_page, source, medium, campaign, content) AS r
           FROM sessions),
l AS (SELECT *, row_number() OVER (PARTITION BY visitor_id, lead_id, amount, created_at, closing_reason, status_id, learning_format) AS r
      FROM leads),
v AS (SELECT *, row_number() OVER (PARTITION BY ad_id, campaign_id, campaign_name, utm_source, utm_medium, utm_campaign, utm_content, campaign_date, daily_spent) AS r FROM vk_ads),
y AS (SELECT *, row_number() OVER (PARTITION BY ad_id, campaign_id, campaign_name, utm_source, utm_medium, utm_campaign, utm_content, campaign_date, daily_spent) AS r FROM ya_ads)
SELECT 'sessions' AS table_name, 'null_visitor_id' AS "check", CAST(count(*) FILTER (WHERE visitor_id IS NULL) AS BIGINT) AS failing_rows, CAST(count(*) AS BIGINT) AS total_rows FROM s
UNION ALL SELECT 'sessions', 'null_visit_date', count(*) FILTER (WHERE visit_date IS NULL), count(*) FROM s
UNION ALL SELECT 'sessions', 'repeated_row', count(*) FILTER (WHERE r > 1), count(*) FROM s
UNION ALL SELECT 'sessions', 'medium_variant', count(*) FILTER (WHERE coalesce(medium <> lower(regexp_replace(medium, '^\s+|\s+$', '', 'g')), false)), count(*) FROM s
UNION ALL SELECT 'leads', 'null_visitor_id', count(*) FILTER (WHERE visitor_id IS NULL), count(*) FROM l
UNION ALL SELECT 'leads', 'null_lead_id', count(*) FILTER (WHERE lead_id IS NULL), count(*) FROM l
UNION ALL SELECT 'leads', 'repeated_row', count(*) FILTER (WHERE r > 1), count(*) FROM l
UNION ALL SELECT 'leads', 'negative_amount', count(*) FILTER (WHERE amount < 0), count(*) FROM l
UNION ALL SELECT 'vk_ads', 'repeated_row', count(*) FILTER (WHERE r > 1), count(*) FROM v
UNION ALL SELECT 'vk_ads', 'null_utm_campaign', count(*) FILTER (WHERE utm_campaign IS NULL), count(*) FROM v
UNION ALL SELECT 'vk_ads', 'negative_spend', count(*) FILTER (WHERE daily_spent < 0), count(*) FROM v
UNION ALL SELECT 'ya_ads', 'repeated_row', count(*) FILTER (WHERE r > 1), count(*) FROM y
UNION ALL SELECT 'ya_ads', 'null_utm_campaign', count(*) FILTER (WHERE utm_campaign IS NULL), count(*) FROM y
UNION ALL SELECT 'ya_ads', 'negative_spend', count(*) FILTER (WHERE daily_spent < 0), count(*) FROM y
