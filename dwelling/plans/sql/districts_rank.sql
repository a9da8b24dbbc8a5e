-- Districts of the modelled city ranked by rounded mean unit price.
SELECT *, rank() OVER (ORDER BY avg_unit_price DESC) AS price_rank FROM (
    SELECT district, count(*) AS n_listings, round(avg(unit_price), 0) AS avg_unit_price,
        round(avg(area_sqm), 1) AS avg_area, round(avg(2024 - build_year), 1) AS avg_age
    FROM listings WHERE city = :city GROUP BY district)
