-- Usage statistics of the valuation log.
SELECT count(*) AS n_total, round(avg(p50), 0) AS avg_p50,
    (SELECT round(p50, 0) FROM (
        SELECT p50, row_number() OVER (ORDER BY p50, seq) - 1 AS i, count(*) OVER () AS k
        FROM prediction_log WHERE p50 IS NOT NULL) WHERE i = k // 2) AS median_p50,
    round(avg(interval_width_pct), 1) AS avg_width,
    (SELECT ts FROM prediction_log WHERE ts IS NOT NULL ORDER BY seq DESC LIMIT 1) AS last_ts
FROM prediction_log
