-- Summary of price changes of the modelled city.
SELECT count(*) AS n_changed, round(avg(pct_change), 2) AS avg_pct_change,
    count(*) FILTER (WHERE pct_change < 0) AS n_reduced,
    round(100.0 * count(*) FILTER (WHERE pct_change < 0) / nullif(count(*), 0), 1) AS pct_reduced
FROM price_change WHERE city = :city
