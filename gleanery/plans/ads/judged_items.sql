-- The rows of `items`, which the including statement defines, typed and with their first failure.
WITH typed AS (
    SELECT seq, url, date_scraped, date_last_seen,
           nullif(COLUMNS(['address', 'zip_code', 'city', 'canton', 'rooms', 'floor']), ''),
           TRY_CAST(regexp_extract(COLUMNS(['price_chf', 'area_m2', 'utilities_chf']),
                                   '^[\s\v\x85\p{Z}]*([+-]?[0-9]+)[\s\v\x85\p{Z}]*$', 1) AS BIGINT),
           CASE WHEN regexp_full_match(date_available, '\d{1,2}\.\d{1,2}\.\d{4}') AND date_available NOT LIKE '%.0000'
                THEN CAST(try_strptime(date_available, '%d.%m.%Y') AS DATE) END AS date_available
    FROM items
)
SELECT seq, address, zip_code, city, canton, price_chf, rooms, area_m2, floor, utilities_chf, date_available,
       date_scraped, date_last_seen, url,
       CASE WHEN price_chf IS NULL THEN 'bad_price'
            WHEN zip_code IS NULL OR NOT regexp_full_match(zip_code, '\p{Nd}{4}') THEN 'bad_zip'
            WHEN rooms IS NULL THEN 'no_rooms'
            WHEN address IS NULL OR city IS NULL OR canton IS NULL THEN 'no_location' END AS reject_reason
FROM typed
