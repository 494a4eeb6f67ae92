SELECT seq, in_location[1] AS address, in_location[2] AS zip_code, in_location[4] AS city,
       nullif(trim(in_location[5], ', '), '') AS canton, nullif(trim(in_headline[1], ' Zimer'), '') AS rooms,
       nullif(trim(in_headline[3], ' m²'), '') AS area_m2, nullif(trim(in_price[1], 'CHF .—–'), '') AS price_chf,
       day AS date_scraped, in_available[2] AS date_available, day AS date_last_seen, in_floor[2] AS floor,
       nullif(trim(in_utilities[2], 'CHF .—–'), '') AS utilities_chf, split_part(url, '?', 1) AS url
FROM {{layout_a_nodes}} WHERE portal = 'a' AND kind = 'ad'
