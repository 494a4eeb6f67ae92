-- The rows of `checks`, which the including statement defines, that follow their URL's history.
SELECT c.seq, c.url, c.date, c.price_chf,
       lag(c.price_chf, 1, s.price_chf) OVER (PARTITION BY c.url ORDER BY c.date, c.seq) AS previous_price_chf
FROM checks c JOIN {{latest_prices}} s ON s.url = c.url
WHERE c.price_chf IS NOT NULL AND (c.date, c.seq) > (s.date, s.seq)
