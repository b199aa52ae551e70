-- Costs per visitor, lead and paying lead of the spending funnel, per campaign and month.
SELECT date_trunc('month', strptime(visit_day, '%d-%m-%Y'))::DATE AS month, utm_source, utm_medium, utm_campaign, sum(spent)::BIGINT AS spent,
       sum(spent) / nullif(sum(visitors), 0)::DOUBLE AS cpu, sum(spent) / nullif(sum(leads), 0)::DOUBLE AS cpl,
       sum(spent) / nullif(sum(pu_count), 0)::DOUBLE AS cppu
FROM ({campaign_funnel})
GROUP BY month, utm_source, utm_medium, utm_campaign
