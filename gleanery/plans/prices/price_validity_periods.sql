WITH daily AS (
    FROM prices QUALIFY row_number() OVER (PARTITION BY url, date ORDER BY seq DESC) = 1
), starts AS (
    FROM daily QUALIFY price_chf IS DISTINCT FROM lag(price_chf) OVER (PARTITION BY url ORDER BY date)
), periods AS (
    SELECT *, lead(date) OVER (PARTITION BY url ORDER BY date) AS next_from FROM starts
)
SELECT url, date AS valid_from,
       CASE WHEN next_from IS NOT NULL THEN next_from - 1 WHEN seen IS NOT NULL THEN greatest(seen, date) END
           AS valid_to,
       price_chf, CAST(valid_to - valid_from + 1 AS INTEGER) AS n_days, next_from IS NULL AS is_last
FROM periods LEFT JOIN (SELECT url, max(date_last_seen) AS seen FROM listings GROUP BY url) USING (url)
