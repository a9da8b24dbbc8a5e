-- Ten equal-count unit-price tiles.
SELECT decile, count(*) AS n_listings, round(min(unit_price), 0) AS price_min, round(max(unit_price), 0) AS price_max,
    round(avg(unit_price), 0) AS avg_unit_price, round(avg(area_sqm), 1) AS avg_area
FROM (SELECT *, ntile(10) OVER (ORDER BY unit_price, hhid) AS decile FROM listings WHERE city = :city)
GROUP BY decile
