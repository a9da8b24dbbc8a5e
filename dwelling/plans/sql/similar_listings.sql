-- Five same-district listings nearest in floor area per accepted, known request.
, acc AS (SELECT * FROM valuation_requests WHERE district IS NOT NULL AND length(district) BETWEEN 2 AND 10
    AND coalesce(length(bizcircle), 0) <= 20 AND coalesce(length(community), 0) <= 30
    AND rooms BETWEEN 0 AND 10 AND halls BETWEEN 0 AND 10 AND area_sqm > 5 AND area_sqm <= 1000
    AND (total_floors IS NULL OR total_floors BETWEEN 1 AND 120)
    AND (build_year IS NULL OR build_year BETWEEN 1900 AND 2026)
    AND coalesce(length(floor_pos), 0) <= 10 AND coalesce(length(dir_main), 0) <= 4
    AND coalesce(length(renovation), 0) <= 10)
, bj AS (SELECT * FROM listings WHERE city = :city)
, req AS (SELECT * FROM acc WHERE (SELECT count(*) FROM bj) = 0 OR district IN (SELECT district FROM bj))
SELECT request_id, rk, hhid, community, bizcircle, area_sqm, unit_price, rooms, halls, build_year, floor_pos,
    renovation, total_floors FROM (
    SELECT r.request_id, l.*, row_number() OVER (PARTITION BY r.request_id
        ORDER BY abs(l.area_sqm - r.area_sqm), l.hhid) AS rk
    FROM req r JOIN bj l ON r.district = l.district)
WHERE rk <= 5
