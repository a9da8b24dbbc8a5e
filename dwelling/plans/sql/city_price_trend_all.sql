-- Mean unit price per city and snapshot date.
SELECT *, round((avg_unit_price - lag(avg_unit_price) OVER w) * 100.0 / lag(avg_unit_price) OVER w, 2) AS mom_pct
FROM (SELECT city, snapshot_date, count(*) AS n_listings, round(avg(unit_price), 0) AS avg_unit_price
      FROM listings_all GROUP BY city, snapshot_date)
WINDOW w AS (PARTITION BY city ORDER BY snapshot_date)
