-- Modelled city's listings with a known unit price.
SELECT hhid, district, coalesce(bizcircle, '未知') AS bizcircle, community, unit_price, area_sqm, rooms, halls,
    build_year, last_seen
FROM listings WHERE city = :city AND unit_price IS NOT NULL
