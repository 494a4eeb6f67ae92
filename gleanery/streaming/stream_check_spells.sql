WITH checks AS (
    SELECT DISTINCT seq, split_part(url, '?', 1) AS url, date FROM raw_prices WHERE price_chf <> ''
), pauses AS (
    SELECT *, date - lag(date) OVER (PARTITION BY url ORDER BY date, seq) AS pause FROM checks
), numbered AS (
    SELECT *, count(*) FILTER (pause >= 7) OVER (PARTITION BY url ORDER BY date, seq) AS spell FROM pauses
)
SELECT url, min(date) AS first_date, max(date) AS last_date, count(*) AS n_checks, count(DISTINCT date) AS n_days
FROM numbered GROUP BY url, spell
