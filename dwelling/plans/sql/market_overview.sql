-- One-row market summary.
, dr AS (SELECT district, round(avg(unit_price), 0) AS a FROM listings WHERE city = :city GROUP BY 1)
, ranked AS (SELECT district, rank() OVER (ORDER BY a DESC) AS r FROM dr)
, cc AS (SELECT city, avg(unit_price) AS a FROM listings GROUP BY 1)
, tr AS (SELECT snapshot_date, round(avg(unit_price), 0) AS v FROM listings_all WHERE city = :city
    GROUP BY 1 HAVING count(*) >= 100)
, pz AS (SELECT total_price_wan, row_number() OVER (ORDER BY total_price_wan DESC, hhid) AS rn,
        count(*) OVER () AS n FROM listings WHERE city = :city)
, pc AS (SELECT count(*) AS n_changed, round(100.0 * count(*) FILTER (WHERE pct_change < 0) / nullif(count(*), 0), 1) AS pct_reduced
    FROM price_change WHERE city = :city)
SELECT
    (SELECT count(*) FROM listings WHERE city = :city) AS n_listings_bj,
    (SELECT round(100.0 * sum(total_price_wan) FILTER (WHERE rn <= floor(0.2 * n)) / sum(total_price_wan), 1) FROM pz)
        AS top20_value_share,
    (SELECT list(district ORDER BY r, district)[1:8] FROM ranked) AS top_districts,
    (SELECT city FROM cc ORDER BY a DESC, city LIMIT 1) AS dearest_city,
    (SELECT CASE WHEN count(*) >= 2 THEN round((arg_max(v, snapshot_date) - arg_min(v, snapshot_date)) * 100.0
        / arg_min(v, snapshot_date), 1) END FROM tr) AS cum_change_pct,
    (SELECT pct_reduced FROM pc) AS pct_reduced,
    (SELECT n_changed FROM pc) AS n_changed
