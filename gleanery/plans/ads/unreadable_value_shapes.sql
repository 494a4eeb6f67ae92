WITH texts AS (
    SELECT unnest(['price_chf', 'area_m2', 'utilities_chf', 'date_available']) AS field_name,
           unnest([r.price_chf, r.area_m2, r.utilities_chf, r.date_available]) AS text,
           unnest([v.price_chf IS NULL, v.area_m2 IS NULL, v.utilities_chf IS NULL, v.date_available IS NULL]) AS fails
    FROM (SELECT DISTINCT * FROM raw_listings) r JOIN {{validate_listing_items}} v USING (seq)
)
SELECT field_name, regexp_replace(text, '[0-9]+', '9', 'g') AS shape, count(*) AS n_items, min(text) AS example
FROM texts WHERE fails AND text <> '' GROUP BY ALL
