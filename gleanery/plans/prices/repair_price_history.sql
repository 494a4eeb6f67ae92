WITH completed AS (
    SELECT url, date, seq, price_chf, false AS restored FROM prices
    UNION ALL
    SELECT url, date_scraped, seq, price_chf, true FROM {{stored_ads}} a
    WHERE NOT EXISTS (FROM prices p WHERE p.url = a.url AND p.date <= a.date_scraped)
)
SELECT * FROM completed QUALIFY price_chf IS DISTINCT FROM lag(price_chf) OVER (PARTITION BY url ORDER BY date, seq)
