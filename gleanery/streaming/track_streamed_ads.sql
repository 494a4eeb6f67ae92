WITH ads AS MATERIALIZED (FROM {{stream_ingest_listings}}), history AS MATERIALIZED (
    FROM prices UNION ALL SELECT seq, url, date_scraped, price_chf FROM ads WHERE is_new
)
SELECT *, url IN (SELECT url FROM ads WHERE is_new) AS is_new
FROM (WITH listings AS (FROM ads), prices AS (FROM history) FROM {{track_prices}})
