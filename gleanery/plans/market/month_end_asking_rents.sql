WITH online AS (
    SELECT url, canton, price_chf,
           CAST(unnest(generate_series(date_scraped, date_last_seen, INTERVAL 1 DAY)) AS DATE) AS day
    FROM {{stored_ads}}
), rents AS (
    SELECT *, coalesce((
        SELECT p.price_chf FROM prices p WHERE p.url = o.url AND p.date <= o.day ORDER BY p.date DESC,
               p.seq DESC LIMIT 1
    ), price_chf) AS rent
    FROM online o WHERE day = last_day(day)
)
SELECT day AS month_end, canton, count(*) AS n_ads, median(rent) AS median_chf,
       count(*) FILTER (rent < price_chf) AS n_reduced
FROM rents GROUP BY day, canton
