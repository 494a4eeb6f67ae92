WITH RECURSIVE edges AS MATERIALIZED (
    SELECT split_part(request_url, '?', 1) AS source, split_part(url, '?', 1) AS target
    FROM fetched_pages WHERE kind IN ('ad', 'price') AND source <> target
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY fetched_at DESC, seq DESC) = 1
), walks AS (
    SELECT source, target, [source] AS path FROM edges
    UNION ALL
    SELECT w.source, e.target, list_append(w.path, e.source)
    FROM walks w JOIN edges e ON e.source = w.target WHERE NOT list_contains(w.path, e.source)
)
SELECT e.source AS url, w.target AS final_url, CAST(len(w.path) AS INTEGER) AS hops, w.target IS NULL AS in_cycle
FROM edges e LEFT JOIN (FROM walks WHERE target NOT IN (SELECT source FROM edges)) w USING (source)
