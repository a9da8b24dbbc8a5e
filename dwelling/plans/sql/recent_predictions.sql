-- Five most recent valuations by insertion order.
SELECT row_number() OVER (ORDER BY seq DESC) AS rk, seq, ts, district, area_sqm, rooms, p50, interval_width_pct
FROM prediction_log ORDER BY seq DESC LIMIT 5
