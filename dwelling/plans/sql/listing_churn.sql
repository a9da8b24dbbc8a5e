-- New, continuing, returning and gone listings per city and snapshot date.
, seen AS (SELECT DISTINCT city, hhid, snapshot_date FROM listings_all)
, d AS (SELECT city, snapshot_date, lag(snapshot_date) OVER w AS city_prev, lead(snapshot_date) OVER w AS city_next
    FROM (SELECT DISTINCT city, snapshot_date FROM seen) WINDOW w AS (PARTITION BY city ORDER BY snapshot_date))
, r AS (SELECT *, lag(snapshot_date) OVER w AS own_prev, lead(snapshot_date) OVER w AS own_next FROM seen
    WINDOW w AS (PARTITION BY city, hhid ORDER BY snapshot_date))
, j AS (SELECT r.*, d.city_prev, d.city_next FROM r JOIN d USING (city, snapshot_date))
, present AS (SELECT city, snapshot_date, count(*) AS n_listings,
        count(*) FILTER (WHERE own_prev IS NULL) AS n_new,
        count(*) FILTER (WHERE own_prev = city_prev) AS n_continuing,
        count(*) FILTER (WHERE own_prev IS NOT NULL AND own_prev <> city_prev) AS n_returning
    FROM j GROUP BY city, snapshot_date)
, gone AS (SELECT city, city_next AS snapshot_date, count(*) AS n_gone FROM j
    WHERE city_next IS NOT NULL AND own_next IS DISTINCT FROM city_next GROUP BY 1, 2)
SELECT p.city, p.snapshot_date, n_listings, n_new, n_continuing, n_returning, coalesce(n_gone, 0) AS n_gone
FROM present p LEFT JOIN gone g USING (city, snapshot_date)
