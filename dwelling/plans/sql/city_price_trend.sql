-- Mean unit price per snapshot date of the modelled city.
SELECT *, round((avg_unit_price - lag(avg_unit_price) OVER w) * 100.0 / lag(avg_unit_price) OVER w, 2) AS mom_pct
FROM (SELECT snapshot_date, count(*) AS n_listings, round(avg(unit_price), 0) AS avg_unit_price
      FROM listings_all WHERE city = :city GROUP BY snapshot_date)
WINDOW w AS (ORDER BY snapshot_date)
