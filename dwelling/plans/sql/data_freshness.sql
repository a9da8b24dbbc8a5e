-- Date range per city and overall.
SELECT city, min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot,
    count(DISTINCT snapshot_date) AS n_snapshots, count(*) AS n_rows
FROM listings_all GROUP BY ROLLUP (city)
