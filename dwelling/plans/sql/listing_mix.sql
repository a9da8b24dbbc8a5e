-- Current listings by city and by district of the modelled city.
SELECT 'city' AS level, city AS value, count(*) AS n FROM listings GROUP BY city
UNION ALL
SELECT 'district', district, count(*) FROM listings WHERE city = :city GROUP BY district
