-- Periods of one asking price per listing: date numbering within the listing minus numbering within the price gives no
-- unique period, so starts are marked and counted.
, day AS (SELECT hhid, snapshot_date, arg_max(unit_price, source_file) AS p FROM listings_all GROUP BY ALL)
, marked AS (SELECT *, lag(p) OVER (PARTITION BY hhid ORDER BY snapshot_date) IS DISTINCT FROM p AS starts FROM day)
, numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY hhid ORDER BY snapshot_date) AS period_no FROM marked)
, per AS (SELECT hhid, period_no::INTEGER AS period_no, min(snapshot_date) AS from_date, max(snapshot_date) AS to_date,
        count(*) AS n_dates, any_value(p) AS unit_price FROM numbered GROUP BY ALL)
SELECT *, round((unit_price - lag(unit_price) OVER w) * 100 / lag(unit_price) OVER w, 2) AS change_pct
FROM per WINDOW w AS (PARTITION BY hhid ORDER BY period_no)
