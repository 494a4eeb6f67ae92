WITH RECURSIVE crawled AS MATERIALIZED (
    FROM fetched_pages WHERE portal IN ('a', 'b') AND kind IN ('start', 'results', 'ad')
), seeds AS MATERIALIZED (
    WITH crawl_requests AS (FROM (SELECT DISTINCT run_id, portal FROM crawled) JOIN {{start_requests}} USING (portal))
    FROM {{keyed_requests}} QUALIFY row_number() OVER (PARTITION BY run_id, portal, request_key ORDER BY canton) = 1
), answers AS MATERIALIZED (
    WITH crawl_requests AS (FROM crawled WHERE html <> '')
    SELECT p.* REPLACE (s.page_template AS page_template)
    FROM {{keyed_requests}} p LEFT JOIN seeds s USING (run_id, portal, request_key)
    QUALIFY seq = min(seq) OVER (PARTITION BY run_id, portal, request_key)
), links AS MATERIALIZED (
    WITH fetched_pages AS (FROM answers)
    SELECT w.*, a.request_key AS source_key FROM {{wanted_requests}} w JOIN answers a ON a.seq = w.source_seq
), reached (run_id, portal, request_key, depth, canton) USING KEY (run_id, portal, request_key) AS (
    SELECT run_id, portal, request_key, 0, canton FROM seeds
    UNION ALL
    SELECT l.run_id, l.portal, l.request_key, min(r.depth) + 1, min(r.canton)
    FROM reached r JOIN links l ON l.run_id = r.run_id AND l.portal = r.portal AND l.source_key = r.request_key
    ANTI JOIN recurring.reached o ON o.run_id = l.run_id AND o.portal = l.portal AND o.request_key = l.request_key
    GROUP BY ALL
), used AS MATERIALIZED (
    SELECT a.* REPLACE (r.canton AS canton) FROM answers a JOIN reached r USING (run_id, portal, request_key)
), items AS MATERIALIZED (WITH fetched_pages AS (FROM used) FROM {{page_items}})
SELECT r.*, u.seq,
       CASE WHEN u.seq IS NULL THEN 'unanswered' WHEN kind <> 'ad' THEN 'followed'
            WHEN u.seq IN (SELECT seq FROM {{new_listings}}) THEN 'inserted'
            ELSE coalesce(reject_reason, 'known') END AS outcome
FROM reached r LEFT JOIN used u USING (run_id, portal, request_key) LEFT JOIN {{judged_items}} j ON j.seq = u.seq
