WITH items AS (FROM raw_listings) SELECT * FROM {{new_listings}}
