SELECT url, portal, zip, canton, price_chf, area_m2,
       TRY_CAST(replace(regexp_extract(rooms, '^\d+([,.]\d+)?$'), ',', '.') AS DOUBLE) AS room_count,
       CASE WHEN floor IN ('EG', 'Erdgeschoss') THEN 0
            ELSE TRY_CAST(regexp_extract(floor, '^(\d{1,3})(\. Stock)?$', 1) AS INTEGER) END AS floor_level,
       CASE WHEN price_chf > 0 AND area_m2 > 0 THEN price_chf / area_m2 END AS rent_per_m2, date_scraped,
       CASE WHEN date_last_seen >= date_scraped THEN CAST(date_last_seen - date_scraped + 1 AS INTEGER) END
           AS days_online,
       date_last_seen > DATE '2024-01-23' AS is_active
FROM {{stored_ads}}
