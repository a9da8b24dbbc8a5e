-- Cities by listings and mean unit price.
SELECT city, n_listings, round(a, 0) AS avg_unit_price, rank() OVER (ORDER BY a DESC) AS rank_by_price
FROM (SELECT city, count(*) AS n_listings, avg(unit_price) AS a FROM listings GROUP BY city)
