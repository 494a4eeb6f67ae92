SELECT * FROM {{readable_checks}}
QUALIFY price_chf IS DISTINCT FROM lag(price_chf) OVER (PARTITION BY url ORDER BY date, seq)
