SELECT canton, CAST(row_number() OVER (PARTITION BY canton ORDER BY change_chf, url) AS INTEGER) AS cut_rank, url,
       first_price_chf, current_price_chf, -change_chf AS cut_chf
FROM {{current_rents}}
WHERE current_price_chf > 0 AND change_chf < 0
  AND url IN (SELECT url FROM {{stored_ads}} WHERE date_last_seen > DATE '2024-01-23')
QUALIFY cut_rank <= 10
