WITH ads AS (FROM {{stored_ads}} WHERE price_chf > 0 AND area_m2 > 0), ranked AS (
    SELECT a.url, a.price_chf, a.area_m2, c.url AS other_url, c.price_chf / c.area_m2 AS per_m2,
           row_number() OVER (
               PARTITION BY a.url ORDER BY abs(c.area_m2 - a.area_m2), c.date_scraped DESC, c.seq DESC) AS place
    FROM ads a LEFT JOIN ads c ON c.zip = a.zip AND c.rooms = a.rooms AND c.date_scraped < a.date_scraped
    WHERE a.date_last_seen > DATE '2024-01-23'
)
SELECT url, price_chf, coalesce(list(other_url ORDER BY place) FILTER (other_url IS NOT NULL), []) AS comparable_urls,
       area_m2 * median(per_m2) AS fair_rent_chf
FROM ranked WHERE place <= 5 GROUP BY url, price_chf, area_m2
