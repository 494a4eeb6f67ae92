WITH judged AS (FROM {{validate_listing_items}}), failures AS (
    SELECT url, count(*) AS n_rejected, count(DISTINCT date_scraped) AS n_days, min(date_scraped) AS first_rejected,
           max(date_scraped) AS last_rejected, last(reject_reason ORDER BY date_scraped, seq) AS last_reason,
           last(seq ORDER BY date_scraped, seq) AS last_seq
    FROM judged WHERE reject_reason IS NOT NULL GROUP BY url
)
SELECT * EXCLUDE (last_seq), EXISTS (
    FROM judged j
    WHERE j.url = f.url AND j.reject_reason IS NULL AND (j.date_scraped, j.seq) > (f.last_rejected, f.last_seq)
) AS mended
FROM failures f WHERE n_days >= 2
