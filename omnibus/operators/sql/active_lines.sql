-- Distinct lines of the raw feed, NULL included.
SELECT DISTINCT line_id FROM pings
