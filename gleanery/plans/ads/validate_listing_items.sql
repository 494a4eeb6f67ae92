WITH items AS (SELECT DISTINCT * FROM raw_listings) SELECT * FROM {{judged_items}}
