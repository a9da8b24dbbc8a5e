-- Three dearest business areas per district.
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY district ORDER BY avg_unit_price DESC, bizcircle ASC NULLS LAST) AS rk
    FROM (SELECT district, bizcircle, count(*) AS n_listings, round(avg(unit_price), 0) AS avg_unit_price
          FROM listings WHERE city = :city GROUP BY district, bizcircle HAVING count(*) >= 30))
WHERE rk <= 3
