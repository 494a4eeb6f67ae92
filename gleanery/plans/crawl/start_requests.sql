SELECT portal, canton, 'start' AS kind, replace(replace(url_template, '{slug}', slug), '{page}', '1') AS request_url,
       CASE WHEN contains(url_template, '{page}') THEN replace(url_template, '{slug}', slug) END AS page_template
FROM search_regions JOIN portals USING (portal)
