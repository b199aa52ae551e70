-- Every distinct visit once, after the whole visit stream has arrived.
SELECT DISTINCT visitor_id, visit_date, landing_page, source, medium, campaign, content FROM sessions
