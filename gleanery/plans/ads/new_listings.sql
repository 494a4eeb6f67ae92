-- The listings that the rows of `items`, which the including statement defines, add to the table.
SELECT * EXCLUDE (reject_reason) RENAME (zip_code AS zip)
FROM {{judged_items}} WHERE reject_reason IS NULL AND url NOT IN (SELECT url FROM listings)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY seq) = 1
