-- Accepted requests whose district is a district of the modelled city.
, acc AS (SELECT * FROM valuation_requests WHERE district IS NOT NULL AND length(district) BETWEEN 2 AND 10
    AND coalesce(length(bizcircle), 0) <= 20 AND coalesce(length(community), 0) <= 30
    AND rooms BETWEEN 0 AND 10 AND halls BETWEEN 0 AND 10 AND area_sqm > 5 AND area_sqm <= 1000
    AND (total_floors IS NULL OR total_floors BETWEEN 1 AND 120)
    AND (build_year IS NULL OR build_year BETWEEN 1900 AND 2026)
    AND coalesce(length(floor_pos), 0) <= 10 AND coalesce(length(dir_main), 0) <= 4
    AND coalesce(length(renovation), 0) <= 10)
, known AS (SELECT DISTINCT district FROM listings WHERE city = :city)
SELECT request_id, district,
    (SELECT count(*) FROM known) = 0 OR district IN (SELECT district FROM known) AS known_district
FROM acc
