-- Index of listings present on both of two neighbouring dates of their city.
, day AS (SELECT city, hhid, snapshot_date, arg_max(unit_price, source_file) AS p FROM listings_all GROUP BY ALL)
, dates AS (SELECT city, snapshot_date, lag(snapshot_date) OVER (PARTITION BY city ORDER BY snapshot_date) AS before
    FROM (SELECT DISTINCT city, snapshot_date FROM listings_all))
, pairs AS (SELECT d.city, d.snapshot_date, ln(now.p / then_.p) AS r
    FROM dates d JOIN day now ON now.city = d.city AND now.snapshot_date = d.snapshot_date
    JOIN day then_ ON then_.city = d.city AND then_.snapshot_date = d.before AND then_.hhid = now.hhid)
, steps AS (SELECT d.city, d.snapshot_date, count(r) AS n_matched, avg(r) AS step
    FROM dates d LEFT JOIN pairs USING (city, snapshot_date) GROUP BY ALL)
SELECT city, snapshot_date, n_matched, (exp(step) - 1) * 100 AS change_pct,
    100 * exp(sum(coalesce(step, 0)) OVER (PARTITION BY city ORDER BY snapshot_date)) AS price_index
FROM steps
