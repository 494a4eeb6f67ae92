WITH marked AS (
    SELECT *, html IS DISTINCT FROM lag(html) OVER (PARTITION BY url ORDER BY fetched_at, seq) AS is_change
    FROM (SELECT DISTINCT * FROM fetched_pages WHERE html IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (is_change) OVER (PARTITION BY url ORDER BY fetched_at, seq) AS version_no FROM marked
)
SELECT url, version_no, min(seq) FILTER (is_change) AS seq, CAST(min(fetched_at) AS DATE) AS first_date,
       CAST(max(fetched_at) AS DATE) AS last_date, count(*) AS n_fetches, min(strlen(html)) AS html_bytes
FROM numbered GROUP BY url, version_no
