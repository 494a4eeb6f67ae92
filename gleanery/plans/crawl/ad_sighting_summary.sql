SELECT portal, url AS link_key, url IN (SELECT url FROM listings) AS is_known, count(*) AS n_links,
       count(DISTINCT seq) AS n_pages, count(DISTINCT day) AS n_days, min(day) AS first_seen, max(day) AS last_seen
FROM {{sightings}} GROUP BY portal, url
