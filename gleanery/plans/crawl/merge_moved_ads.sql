WITH RECURSIVE hops AS MATERIALIZED (
    SELECT IF(portal = 'b', request_url, split_part(request_url, '?', 1)) AS source,
           IF(portal = 'b', url, split_part(url, '?', 1)) AS target
    FROM fetched_pages WHERE portal IN ('a', 'b') AND kind IN ('ad', 'price') AND source <> target
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY fetched_at DESC, seq DESC) = 1
), reached AS (
    FROM hops UNION SELECT r.source, h.target FROM reached r JOIN hops h ON h.source = r.target
)
SELECT source AS url, target AS final_url FROM reached
WHERE target NOT IN (SELECT source FROM hops) AND regexp_matches(target, '^[^?#]*/ad/[^/?#]')
  AND source IN (SELECT url FROM listings) AND target NOT IN (SELECT url FROM listings)
QUALIFY count(*) OVER (PARTITION BY target) = 1
