SELECT * FROM prices QUALIFY row_number() OVER (PARTITION BY url ORDER BY date DESC, seq DESC) = 1
