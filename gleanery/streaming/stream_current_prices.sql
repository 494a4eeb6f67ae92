SELECT url, max(date) AS date, last(seq ORDER BY date, seq) AS seq, last(price_chf ORDER BY date, seq) AS price_chf,
       min(date) AS first_date, min(price_chf) AS min_price_chf, max(price_chf) AS max_price_chf
FROM {{readable_checks}} GROUP BY url
