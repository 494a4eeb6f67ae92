-- Every request on its portal's domain that a result page leads to, repeats included.
WITH wanted AS (
    SELECT seq, link_url AS request_url, 'ad' AS kind
    FROM {{extract_result_links}} WHERE link_key NOT IN (SELECT url FROM listings)
    UNION ALL SELECT seq, request_url, 'results' FROM {{expand_result_pages}}
    UNION ALL SELECT seq, next_url, 'results' FROM {{next_page_edges}}
), keyed AS (
    SELECT *, lower(regexp_extract(request_url, '^[a-z]+://(?:[^/?#]*@)?([^:/?#]*)', 1)) AS host,
           regexp_extract(request_url, '^[^?#]*\??')
           || array_to_string(list_sort(string_split(regexp_extract(request_url, '^[^?#]*\?([^#]*)', 1), '&')), '&')
           AS request_key
    FROM wanted JOIN (SELECT DISTINCT seq, run_id, portal, canton FROM fetched_pages) USING (seq)
)
SELECT run_id, portal, request_key, request_url, kind, canton, seq AS source_seq
FROM keyed JOIN portals USING (portal)
WHERE host = allowed_domain OR ends_with(host, '.' || allowed_domain)
