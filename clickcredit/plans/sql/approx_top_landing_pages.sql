-- The twenty most visited landing pages without query strings.
SELECT split_part(landing_page, '?', 1) AS page, CAST(count(*) AS BIGINT) AS visits
FROM sessions
GROUP BY 1
ORDER BY visits DESC, page ASC NULLS LAST
LIMIT 20
