SELECT url AS request_url, 'price' AS kind, max(date_last_seen) AS date_last_seen
FROM listings WHERE date_last_seen > DATE '2024-01-30' - 7 GROUP BY url
