WITH ads AS (FROM {{stored_ads}} WHERE date_scraped <= date_last_seen), calendar AS (
    SELECT canton, CAST(unnest(generate_series(
        (SELECT min(date_scraped) FROM ads), (SELECT max(date_last_seen) FROM ads), INTERVAL 1 DAY)) AS DATE) AS date
    FROM (SELECT DISTINCT canton FROM ads)
), days AS (
    SELECT canton, date, count(*) FILTER (date_scraped = date) AS n_new,
           count(*) FILTER (date_last_seen = date) AS n_last_seen,
           count(*) FILTER (date BETWEEN date_scraped AND date_last_seen) AS n_online
    FROM calendar JOIN ads USING (canton) GROUP BY canton, date
)
SELECT *, avg(n_new) OVER (PARTITION BY canton ORDER BY date ROWS 6 PRECEDING) AS avg_new_7d FROM days
