WITH patterns AS (
    SELECT *, '(?s)<dt>%s:(?:</dt>\s*)?<dd>(.*?)(?:</dd>|<dt>|</dl>|$)' AS entry
    FROM {{page_markup}} WHERE portal = 'b' AND kind = 'ad'
), fragments AS (
    SELECT seq, canton, url, day,
           regexp_extract(markup, '(?s)<address>(.*?)(?:</address>|$)', 1) AS in_location,
           regexp_extract(markup, printf(entry, 'Anzahl Zimmer'), 1) AS in_rooms,
           regexp_extract(markup, printf(entry, 'Wohnfläche'), 1) AS in_area,
           regexp_extract(markup, printf(entry, 'Miete'), 1) AS in_price,
           regexp_extract(markup, printf(entry, 'Verfügbar ab'), 1) AS in_available,
           regexp_extract(markup, printf(entry, 'Etage'), 1) AS in_floor,
           regexp_extract(markup, printf(entry, 'Nebenkosten'), 1) AS in_utilities
    FROM patterns
), nodes AS (
    SELECT seq, canton, url, day,
           list_filter(regexp_split_to_array(COLUMNS('^in_.*'), '<[^>]*>'), lambda node: node <> '')
    FROM fragments
)
SELECT seq, nullif(trim(in_location[1], ', '), '') AS address,
       nullif(split_part(in_location[2], ' ', 1), '') AS zip_code,
       nullif(split_part(in_location[2], ' ', 2), '') AS city,
       canton, nullif(replace(trim(in_rooms[1], ', '), '.', ','), '') AS rooms,
       nullif(trim(in_area[1], ' m²'), '') AS area_m2,
       nullif(replace(trim(in_price[2], 'CHF .—–'), '’', ''), '') AS price_chf,
       day AS date_scraped, in_available[1] AS date_available, day AS date_last_seen,
       nullif(trim(in_floor[1], ', '), '') AS floor, nullif(trim(in_utilities[2], 'CHF .—–'), '') AS utilities_chf, url
FROM nodes
