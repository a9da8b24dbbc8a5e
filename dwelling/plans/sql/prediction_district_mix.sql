-- Valuations per district, most requested first.
SELECT district, n, row_number() OVER (ORDER BY n DESC, district) AS rk
FROM (SELECT district, count(*) AS n FROM prediction_log WHERE district IS NOT NULL GROUP BY 1)
