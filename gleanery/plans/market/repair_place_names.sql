WITH ads AS (FROM {{stored_ads}}), cities AS (
    SELECT zip, city AS usual_city FROM ads WHERE portal = 'a' GROUP BY zip, city
    QUALIFY row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, city) = 1
), cantons AS (
    SELECT zip, canton AS usual_canton FROM ads GROUP BY zip, canton
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY zip)
)
SELECT url, zip, city, CASE WHEN starts_with(usual_city, city || ' ') THEN usual_city ELSE city END AS new_city,
       canton, coalesce(usual_canton, canton) AS new_canton
FROM ads LEFT JOIN cities USING (zip) LEFT JOIN cantons USING (zip)
WHERE new_city <> city OR new_canton <> canton
