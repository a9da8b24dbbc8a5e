-- Five listings closest to the district median price.
, b AS (SELECT * FROM listings WHERE city = :city),
m AS (SELECT district, quantile_cont(unit_price, 0.5) AS median_price FROM b GROUP BY district)
SELECT district, rk, hhid, community, unit_price, area_sqm, rooms, median_price FROM (
    SELECT b.*, m.median_price,
        row_number() OVER (PARTITION BY b.district ORDER BY abs(b.unit_price - m.median_price), b.hhid) AS rk
    FROM b JOIN m USING (district))
WHERE rk <= 5
