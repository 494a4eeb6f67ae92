WITH authorities AS (
    SELECT DISTINCT *, regexp_extract(request_url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1) AS authority
    FROM crawl_requests
), hosts AS (
    SELECT *, nullif(lower(split_part(split_part(authority, '@', -1), ':', 1)), '') AS host FROM authorities
)
SELECT request_id, request_url, host,
       coalesce(kind = 'price' OR host = allowed_domain OR ends_with(host, '.' || allowed_domain), false) AS allowed
FROM hosts LEFT JOIN portals USING (portal)
