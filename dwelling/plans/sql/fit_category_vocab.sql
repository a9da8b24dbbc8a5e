-- Vocabularies of district, business area and renovation on training rows.
, tr AS (SELECT district, coalesce(bizcircle, '未知') AS bizcircle, renovation FROM listings
    WHERE city = :city AND unit_price IS NOT NULL
      AND ('0x' || left(md5('split:' || hhid::VARCHAR), 8))::UBIGINT / 4294967296.0 >= 0.2)
, lg AS (SELECT 'district' AS column_name, district AS value FROM tr
    UNION ALL SELECT 'bizcircle', bizcircle FROM tr UNION ALL SELECT 'renovation', renovation FROM tr)
, cnt AS (SELECT column_name, value, count(*) AS n FROM lg GROUP BY ALL)
, kept AS (SELECT * FROM cnt WHERE value IS NOT NULL AND value <> '__other__' AND n >= 30)
SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INTEGER AS position, n
FROM kept
UNION ALL
SELECT column_name, '__other__', (count(*) FILTER (WHERE value IS NOT NULL AND value <> '__other__' AND n >= 30))::INTEGER,
    sum(CASE WHEN value IS NULL OR value = '__other__' OR n < 30 THEN n ELSE 0 END)
FROM cnt GROUP BY column_name
