-- Smoothed mean unit price per estate and business area on training rows.
, tr AS (SELECT hhid, community, coalesce(bizcircle, '未知') AS bizcircle, unit_price FROM listings
    WHERE city = :city AND unit_price IS NOT NULL
      AND ('0x' || left(md5('split:' || hhid::VARCHAR), 8))::UBIGINT / 4294967296.0 >= 0.2)
, pr AS (SELECT avg(unit_price) AS prior, count(*) AS n_all FROM tr)
SELECT 'community' AS column_name, community AS value, count(*) AS n,
    (sum(unit_price) + 20 * any_value(prior)) / (count(*) + 20) AS encoding
FROM tr, pr WHERE community IS NOT NULL GROUP BY community
UNION ALL
SELECT 'bizcircle', bizcircle, count(*), (sum(unit_price) + 20 * any_value(prior)) / (count(*) + 20)
FROM tr, pr WHERE bizcircle IS NOT NULL GROUP BY bizcircle
UNION ALL SELECT 'community', NULL, n_all, prior FROM pr
UNION ALL SELECT 'bizcircle', NULL, n_all, prior FROM pr
