WITH cells AS (
    FROM (FROM {{page_items}} WHERE seq IN (SELECT seq FROM fetched_pages WHERE html <> ''))
    UNPIVOT INCLUDE NULLS (text FOR field_name IN (
        address, zip_code, city, canton, rooms, area_m2, price_chf, date_available, floor, utilities_chf))
), days AS MATERIALIZED (
    SELECT portal, date_scraped AS fetch_date, field_name, count(*) AS n_pages, count(text) AS n_filled
    FROM cells GROUP BY ALL
), rates AS (
    SELECT *, n_filled / n_pages AS fill_rate, (
        SELECT sum(e.n_filled) / sum(e.n_pages) FROM days e
        WHERE e.portal = d.portal AND e.field_name = d.field_name AND d.fetch_date - e.fetch_date BETWEEN 1 AND 7
    ) AS earlier_rate
    FROM days d
)
SELECT *, coalesce(fill_rate < earlier_rate / 2, false) AS alert FROM rates
