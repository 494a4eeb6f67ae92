WITH history AS (
    SELECT *, row_number() OVER by_time AS place, lag(price_chf) OVER by_time AS price_before
    FROM prices WINDOW by_time AS (PARTITION BY url ORDER BY date, seq)
), ads AS (FROM {{stored_ads}}), findings AS (
    SELECT url, 'duplicate_listing' AS issue FROM listings WHERE seq NOT IN (SELECT seq FROM ads)
    UNION ALL SELECT url, 'seen_before_scraped' FROM listings WHERE date_last_seen < date_scraped
    UNION ALL SELECT url, 'no_history' FROM ads WHERE url NOT IN (SELECT url FROM prices)
    UNION ALL SELECT url, 'orphan_history' FROM prices WHERE url NOT IN (SELECT url FROM listings)
    UNION ALL SELECT url, 'opening_mismatch' FROM ads JOIN history USING (url)
              WHERE place = 1 AND (date <> date_scraped OR ads.price_chf <> history.price_chf)
    UNION ALL SELECT url, 'repeated_price' FROM history WHERE price_chf = price_before
    UNION ALL SELECT url, 'ambiguous_day' FROM prices GROUP BY url, date HAVING count(DISTINCT price_chf) > 1
)
SELECT url, issue, count(*) AS n_rows FROM findings GROUP BY url, issue
