WITH items AS (FROM {{extract_ads_a}}), seen AS (FROM {{sightings}} WHERE portal = 'a')
SELECT * FROM {{merged_listings}}
