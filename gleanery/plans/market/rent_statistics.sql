SELECT CASE grouping(canton, zip, rooms) WHEN 0 THEN 'rooms' WHEN 1 THEN 'zip' WHEN 3 THEN 'canton' ELSE 'all' END
       AS level,
       canton, zip, rooms, count(*) AS n_ads, avg(price_chf) AS mean_chf, quantile_cont(price_chf, 0.25) AS q1_chf,
       quantile_cont(price_chf, 0.5) AS median_chf, quantile_cont(price_chf, 0.75) AS q3_chf,
       median(price_chf / area_m2) FILTER (area_m2 > 0) AS median_per_m2
FROM {{stored_ads}} WHERE price_chf > 0 GROUP BY ROLLUP (canton, zip, rooms) HAVING count(*) > 0
