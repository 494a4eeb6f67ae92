WITH fetches AS (
    SELECT DISTINCT seq, fetched_at,
           nullif(lower(regexp_extract(request_url, '^[A-Za-z]+://(?:[^/?#]*@)?([^:/?#]*)', 1)), '') AS host
    FROM fetched_pages
), gaps AS (
    SELECT *, date_sub('millisecond', lag(fetched_at) OVER by_time, fetched_at) AS gap_ms
    FROM fetches WINDOW by_time AS (PARTITION BY host ORDER BY fetched_at, seq)
)
SELECT host, CAST(fetched_at AS DATE) AS fetch_date, count(*) AS n_fetches,
       count(*) FILTER (gap_ms < 1000) AS n_too_soon, min(gap_ms) AS shortest_gap_ms
FROM gaps GROUP BY ALL
