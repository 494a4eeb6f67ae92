WITH due AS (
    SELECT DISTINCT date, portal, url, split_part(url, '?', 1) AS cut_url
    FROM listings JOIN (SELECT url, portal FROM {{stored_ads}}) USING (url)
    JOIN (SELECT DISTINCT date FROM raw_prices WHERE date >= DATE '2024-01-30') ON date_last_seen > date - 7
), flagged AS (
    SELECT *, EXISTS (FROM raw_prices r WHERE r.date = due.date AND split_part(r.url, '?', 1) = cut_url) AS is_checked,
           EXISTS (FROM {{readable_checks}} r WHERE r.date = due.date AND r.url = cut_url) AS is_priced
    FROM due
)
SELECT date, portal, count(*) AS n_due, count(*) FILTER (is_checked) AS n_checked,
       count(*) FILTER (is_priced) AS n_priced
FROM flagged GROUP BY date, portal
