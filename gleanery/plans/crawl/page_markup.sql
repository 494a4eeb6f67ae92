-- Each fetch once, with its HTML simplified so far that regular expressions can take it apart.
-- This and the statements built on it hold for the two portals' markup, not for HTML in general.
SELECT * EXCLUDE (html), CAST(fetched_at AS DATE) AS day, html <> '' AS has_content,
       list_reduce(
           [['<H2>', '<h2>'], ['</H2>', '</h2>'], [' HREF=', ' href='], [' class=box', ''],
            ['=result-list', '="result-list"'], ['&auml;', 'ä'], ['&uuml;', 'ü'], ['&mdash;', '—'], ['&#8211;', '–'],
            ['&#x2019;', '’'], ['&sup2;', '²'], ['&nbsp;', chr(160)], ['&amp;', '&']],
           lambda text, pair: [replace(text[1], pair[1], pair[2])],
           [regexp_replace(coalesce(html, ''), '(?s)<script>.*?</script>|<[^>]*$', '', 'g')]
       )[1] AS markup
FROM (SELECT DISTINCT * FROM fetched_pages)
