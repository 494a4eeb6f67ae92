WITH items AS MATERIALIZED (FROM {{page_items}})
SELECT seq, portal, i.url, i.date_scraped AS fetch_date, reject_reason,
       CASE reject_reason WHEN 'bad_price' THEN i.price_chf WHEN 'bad_zip' THEN i.zip_code END AS bad_text
FROM items i JOIN {{judged_items}} USING (seq) WHERE reject_reason IS NOT NULL
