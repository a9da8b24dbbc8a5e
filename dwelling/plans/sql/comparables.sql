-- District and business-area context per accepted, known request.
, acc AS (SELECT * FROM valuation_requests WHERE district IS NOT NULL AND length(district) BETWEEN 2 AND 10
    AND coalesce(length(bizcircle), 0) <= 20 AND coalesce(length(community), 0) <= 30
    AND rooms BETWEEN 0 AND 10 AND halls BETWEEN 0 AND 10 AND area_sqm > 5 AND area_sqm <= 1000
    AND (total_floors IS NULL OR total_floors BETWEEN 1 AND 120)
    AND (build_year IS NULL OR build_year BETWEEN 1900 AND 2026)
    AND coalesce(length(floor_pos), 0) <= 10 AND coalesce(length(dir_main), 0) <= 4
    AND coalesce(length(renovation), 0) <= 10)
, bj AS (SELECT * FROM listings WHERE city = :city)
, req AS (SELECT * FROM acc WHERE (SELECT count(*) FROM bj) = 0 OR district IN (SELECT district FROM bj))
SELECT r.request_id, d.n AS district_n, d.p AS district_avg_price, d.a AS district_avg_area, b.n AS biz_n, b.p AS biz_avg_price
FROM req r
LEFT JOIN (SELECT district, count(*) n, round(avg(unit_price), 0) p, round(avg(area_sqm), 1) a FROM bj GROUP BY 1) d
    ON r.district = d.district
LEFT JOIN (SELECT bizcircle, count(*) n, round(avg(unit_price), 0) p FROM bj WHERE bizcircle IS NOT NULL GROUP BY 1) b
    ON r.bizcircle = b.bizcircle
