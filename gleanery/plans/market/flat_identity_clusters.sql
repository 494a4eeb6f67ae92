WITH RECURSIVE ads AS MATERIALIZED (FROM {{stored_ads}}), links AS MATERIALIZED (
    SELECT a.seq AS source, b.seq AS target FROM ads a JOIN ads b USING (zip, rooms, plain_address)
    UNION
    SELECT a.seq, b.seq FROM ads a JOIN ads b USING (zip, rooms, area_m2, price_chf, utilities_chf, date_available)
), reached AS (
    FROM links UNION SELECT r.source, l.target FROM reached r JOIN links l ON l.source = r.target
)
SELECT a.url, min(b.seq) AS flat_id, count(*) AS n_ads, min(b.date_scraped) AS first_scraped
FROM reached JOIN ads a ON a.seq = source JOIN ads b ON b.seq = target GROUP BY a.url
