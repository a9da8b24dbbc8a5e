-- Twenty lowest percentage changes.
SELECT row_number() OVER (ORDER BY pct_change, hhid) AS rank, hhid, district, bizcircle, community,
    prev_date, prev_price, last_date, last_price, pct_change
FROM price_change WHERE city = :city ORDER BY pct_change, hhid LIMIT 20
