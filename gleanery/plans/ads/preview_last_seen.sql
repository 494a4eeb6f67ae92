SELECT l.seq, url, l.date_last_seen AS seen_before, max(day) AS date_last_seen
FROM listings l JOIN {{sightings}} USING (url) WHERE day > l.date_last_seen GROUP BY ALL
