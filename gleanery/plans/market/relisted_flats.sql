SELECT a.url, p.url AS previous_url, CAST(a.date_scraped - p.date_last_seen AS INTEGER) AS gap_days, a.price_chf,
       p.price_chf AS previous_price_chf,
       CASE WHEN a.price_chf > 0 AND p.price_chf > 0 THEN a.price_chf / p.price_chf END AS price_ratio
FROM {{stored_ads}} a JOIN {{stored_ads}} p USING (zip, rooms, plain_address)
WHERE p.url <> a.url AND p.date_last_seen < a.date_scraped
QUALIFY row_number() OVER (PARTITION BY a.url ORDER BY p.date_last_seen DESC, p.seq DESC) = 1
