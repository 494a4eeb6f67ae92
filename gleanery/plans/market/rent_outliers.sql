WITH quartiles AS (
    SELECT canton, rooms, quantile_cont(price_chf, 0.25) AS q1_chf, quantile_cont(price_chf, 0.75) AS q3_chf
    FROM {{stored_ads}} GROUP BY canton, rooms HAVING count(*) >= 8
)
SELECT url, canton, rooms, price_chf, q1_chf, q3_chf,
       CASE WHEN q1_chf - price_chf > 3 * (q3_chf - q1_chf) THEN 'low'
            WHEN price_chf - q3_chf > 3 * (q3_chf - q1_chf) THEN 'high' END AS side
FROM {{stored_ads}} JOIN quartiles USING (canton, rooms) WHERE side IS NOT NULL
