WITH items AS (FROM {{page_items}}), seen AS (FROM {{sightings}})
SELECT * FROM {{merged_listings}}
