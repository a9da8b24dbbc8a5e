-- Each city's rounded mean against the base city.
, c AS (SELECT city, round(avg(unit_price), 0) AS avg_unit_price FROM listings GROUP BY city)
SELECT city, avg_unit_price,
    CASE WHEN city <> :city THEN round((avg_unit_price - (SELECT avg_unit_price FROM c WHERE city = :city)) * 100.0
        / (SELECT avg_unit_price FROM c WHERE city = :city), 1) END AS pct_vs_base
FROM c
