-- First-to-last change per district and the spread between best and worst.
, t AS (SELECT district, snapshot_date, count(*) AS n, round(avg(unit_price), 0) AS v
    FROM listings_all WHERE city = :city AND district <> '其他' GROUP BY 1, 2 HAVING count(*) >= 30)
, p AS (SELECT district, count(*) AS n_points, arg_min(v, snapshot_date) AS first_v, arg_max(v, snapshot_date) AS last_v
    FROM t GROUP BY 1 HAVING count(*) >= 2)
, q AS (SELECT *, (last_v - first_v) * 100.0 / first_v AS pct_raw FROM p)
SELECT district, n_points, round(pct_raw, 1) AS pct,
    district = (SELECT district FROM q ORDER BY pct_raw DESC, district LIMIT 1) AS is_best,
    district = (SELECT district FROM q ORDER BY pct_raw, district LIMIT 1) AS is_worst,
    CASE WHEN (SELECT count(*) FROM q) >= 2 THEN round((SELECT max(pct_raw) FROM q) - (SELECT min(pct_raw) FROM q), 1) END AS spread_pp
FROM q
