WITH RECURSIVE edges AS MATERIALIZED (
    SELECT DISTINCT run_id, page_url, next_url FROM {{next_page_edges}}
), walks AS (
    SELECT DISTINCT run_id, url AS root_url, url, [url] AS path FROM fetched_pages WHERE portal = 'b' AND kind = 'start'
    UNION ALL
    SELECT w.run_id, w.root_url, e.next_url, list_append(w.path, e.next_url)
    FROM walks w JOIN edges e ON e.run_id = w.run_id AND e.page_url = w.url
    WHERE NOT list_contains(w.path, e.next_url)
)
SELECT run_id, root_url, url, CAST(min(len(path)) - 1 AS INTEGER) AS depth,
       EXISTS (FROM fetched_pages p WHERE p.run_id = w.run_id AND p.url = w.url AND p.html IS NOT NULL) AS fetched
FROM walks w GROUP BY run_id, root_url, url
