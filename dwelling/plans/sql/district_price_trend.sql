-- Mean unit price per district and snapshot date of the modelled city.
SELECT district, snapshot_date, count(*) AS n_listings, round(avg(unit_price), 0) AS avg_unit_price
FROM listings_all WHERE city = :city AND district <> '其他' GROUP BY district, snapshot_date
