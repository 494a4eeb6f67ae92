-- The listings table after `items` and the links in `seen`, which the including statement defines.
SELECT * REPLACE (greatest(date_last_seen, (SELECT max(day) FROM seen WHERE seen.url = ads.url)) AS date_last_seen)
FROM (SELECT *, false AS is_new FROM listings UNION ALL SELECT *, true FROM {{new_listings}}) ads
