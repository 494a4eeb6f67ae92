WITH ads AS (
    SELECT canton, CAST(date_last_seen - date_scraped + 1 AS INTEGER) AS days_online,
           date_last_seen <= DATE '2024-01-23' AS has_ended
    FROM {{stored_ads}} WHERE date_scraped <= date_last_seen
), durations AS (
    SELECT canton, days_online,
           (SELECT count(*) FROM ads o WHERE o.canton = a.canton AND o.days_online >= a.days_online) AS n_at_risk,
           count(*) FILTER (has_ended) AS n_ended, count(*) FILTER (NOT has_ended) AS n_censored
    FROM ads a GROUP BY canton, days_online
)
SELECT *, product(1 - n_ended / n_at_risk) OVER (PARTITION BY canton ORDER BY days_online) AS survival FROM durations
