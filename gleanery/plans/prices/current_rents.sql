SELECT url, canton, a.price_chf AS first_price_chf, p.price_chf AS current_price_chf, p.date AS price_date,
       p.price_chf - a.price_chf AS change_chf, (SELECT count(*) FROM prices WHERE prices.url = a.url) AS n_prices
FROM {{stored_ads}} a LEFT JOIN {{latest_prices}} p USING (url)
