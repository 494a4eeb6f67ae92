SELECT seq, CAST(link_no AS INTEGER) AS link_no, portal, page_url, link_url,
       CASE portal WHEN 'a' THEN split_part(link_url, '?', 1) ELSE link_url END AS link_key
FROM {{absolute_links}} WHERE role = 'ad'
