SELECT window_start, count(*) AS n_items, count(*) FILTER (reject_reason IS NULL) AS n_accepted,
       count(*) FILTER (reject_reason = 'bad_price') AS n_bad_price,
       count(*) FILTER (reject_reason = 'bad_zip') AS n_bad_zip,
       count(*) FILTER (reject_reason = 'no_rooms') AS n_no_rooms,
       count(*) FILTER (reject_reason = 'no_location') AS n_no_location, count(reject_reason) / count(*) AS reject_rate
FROM (SELECT reject_reason, date_scraped - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
      FROM {{validate_listing_items}})
GROUP BY window_start
