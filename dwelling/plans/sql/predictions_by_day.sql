-- Daily valuations.
SELECT left(ts, 10) AS day, count(*) AS n, round(avg(p50), 0) AS avg_p50,
    round(avg(interval_width_pct), 1) AS avg_width
FROM prediction_log WHERE ts IS NOT NULL AND left(ts, 10) <> '' GROUP BY 1
