-- Each stored URL's first row, with its address in plain form.
SELECT *, replace(replace(replace(lower(address), 'strasse', 'str'), '.', ''), ' ', '') AS plain_address,
       CASE WHEN starts_with(url, 'https://a.example/') THEN 'a'
            WHEN starts_with(url, 'https://b.example/') THEN 'b' ELSE 'other' END AS portal
FROM listings QUALIFY row_number() OVER (PARTITION BY url ORDER BY seq) = 1
