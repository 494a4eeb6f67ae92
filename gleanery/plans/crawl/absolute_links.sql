-- The ad links and the next link of each result page, made absolute.
WITH scopes AS (
    SELECT *, coalesce(nullif(regexp_extract(markup, '<base href="([^"]*)"', 1), ''), url) AS base,
           CASE portal
               WHEN 'a' THEN array_to_string(regexp_extract_all(markup, '(?s)<article>.*?(?:</article>|$)'), '')
               WHEN 'b' THEN regexp_extract(markup, '(?s)data-test="result-list">(?:\s*<div>.*?(?:</div>|$))*')
           END AS scope
    FROM {{page_markup}} WHERE kind IN ('start', 'results')
), lists AS (
    SELECT *, 'ad' AS role, regexp_extract_all(scope, '<a [^>]*href="([^"]*)"', 1) AS hrefs FROM scopes
    UNION ALL
    SELECT *, 'next', regexp_extract_all(markup, '<a aria-label="Zur nächsten Seite" href="([^"]*)"', 1)[:1]
    FROM scopes WHERE portal = 'b'
), links AS (
    SELECT seq, run_id, portal, canton, day, url AS page_url, base, role,
           trim(unnest(hrefs)) AS href, generate_subscripts(hrefs, 1) AS link_no
    FROM lists
), merged AS (
    SELECT *, CASE WHEN regexp_matches(href, '^[a-z]+:') THEN ''
                   WHEN href LIKE '//%' THEN regexp_extract(base, '^[a-z]+:')
                   WHEN href LIKE '/%' THEN regexp_extract(base, '^[a-z]+://[^/]*')
                   WHEN href LIKE '?%' THEN regexp_extract(base, '^[^?#]*')
                   ELSE regexp_extract(base, '^[^?#]*/') END || href AS dotted
    FROM links
)
SELECT * EXCLUDE (base, href, dotted),
       regexp_replace(regexp_replace(dotted, '^(.*?//[^/]*.*?)(/[^/]*)?/\.\./', '\1/'),
                      '^(.*?//[^/]*.*?)(/[^/]*)?/\.\./', '\1/') AS link_url
FROM merged
