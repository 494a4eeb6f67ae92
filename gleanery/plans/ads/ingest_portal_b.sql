WITH items AS (FROM {{extract_ads_b}}), seen AS (FROM {{sightings}} WHERE portal = 'b')
SELECT * FROM {{merged_listings}}
