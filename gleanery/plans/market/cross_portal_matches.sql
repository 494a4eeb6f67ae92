-- DuckDB's levenshtein counts bytes, so each pair's code points are first renamed to single bytes.
WITH ads AS (FROM {{stored_ads}} WHERE date_scraped <= date_last_seen), pairs AS (
    SELECT a.url AS url_a, b.url AS url_b, zip, b.price_chf - a.price_chf AS price_gap_chf,
           regexp_extract_all(a.plain_address, '(?s).') AS letters_a,
           regexp_extract_all(b.plain_address, '(?s).') AS letters_b,
           list_sort(list_distinct(letters_a || letters_b)) AS alphabet
    FROM ads a JOIN ads b USING (zip, rooms)
    WHERE a.portal = 'a' AND b.portal = 'b' AND a.date_scraped <= b.date_last_seen
      AND b.date_scraped <= a.date_last_seen
)
SELECT url_a, url_b, zip, CAST(levenshtein(
           array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_a], ''),
           array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_b], '')
       ) AS INTEGER) AS address_edits, price_gap_chf
FROM pairs WHERE address_edits <= 2
