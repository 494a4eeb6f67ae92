-- The text nodes that portal a's field paths match on each page.
WITH leads AS (
    SELECT *, array_to_string(
        regexp_extract_all(markup, '(?s)<(?:main|aside)>.*?(<article>.*?(?:</article>|$))', 1), '') AS first_articles
    FROM {{page_markup}}
), fragments AS (
    SELECT seq, portal, kind, url, request_url, day,
           regexp_extract(markup, '(?s)<h2>Standort</h2>\s*<p>(.*?)(?:</p>|</article>|$)', 1) AS in_location,
           array_to_string(regexp_extract_all(first_articles, '(?s)<article>(<h2>.*?)(?:</h2>|$)', 1), '')
               AS in_headline,
           regexp_extract(first_articles, '(?s)<div><h2>(.*?)(?:</h2>|$)', 1) AS in_price,
           regexp_extract(markup, '(?s)<tr>(\s*<td>Verfügbarkeit.*?)(?:</?tr>|</table>|$)', 1) AS in_available,
           regexp_extract(markup, '(?s)<tr>(\s*<td>Stockwerk.*?)(?:</?tr>|</table>|$)', 1) AS in_floor,
           regexp_extract(markup, '(?s)<tr>(\s*<td>Neben.*?)(?:</?tr>|</table>|$)', 1) AS in_utilities
    FROM leads
)
SELECT seq, portal, kind, url, request_url, day,
       list_filter(regexp_split_to_array(COLUMNS('^in_.*'), '<[^>]*>'), lambda node: node <> '')
FROM fragments
