WITH steps AS (
    SELECT url, date, price_chf, lag(price_chf) OVER by_time AS old_price, date - lag(date) OVER by_time AS days_since
    FROM prices WINDOW by_time AS (PARTITION BY url ORDER BY date, seq)
)
SELECT canton, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) FILTER (price_chf < old_price) AS n_cuts,
       count(*) FILTER (price_chf > old_price) AS n_rises, count(DISTINCT url) AS n_ads,
       median(price_chf / old_price) AS median_ratio, avg(days_since) AS mean_days_since
FROM steps LEFT JOIN (SELECT url, canton FROM {{stored_ads}}) USING (url)
WHERE price_chf > 0 AND old_price > 0 AND price_chf <> old_price GROUP BY ALL
