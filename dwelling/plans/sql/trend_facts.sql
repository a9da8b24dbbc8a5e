-- Headline facts of each city's price series over periods with at least 100 listings.
, t AS (SELECT city, snapshot_date, round(avg(unit_price), 0) AS v FROM listings_all
    GROUP BY city, snapshot_date HAVING count(*) >= 100)
, s AS (SELECT *, (v - lag(v) OVER w) * 100.0 / lag(v) OVER w AS chg FROM t
    WINDOW w AS (PARTITION BY city ORDER BY snapshot_date))
, isl AS (SELECT *, coalesce(chg < 0, false) AS dec,
        sum(CASE WHEN coalesce(chg < 0, false) THEN 0 ELSE 1 END) OVER (PARTITION BY city ORDER BY snapshot_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island FROM s)
, runs AS (SELECT city, max(n) AS longest FROM (SELECT city, island, count(*) AS n FROM isl WHERE dec GROUP BY 1, 2) GROUP BY 1)
, agg AS (SELECT city, count(*) AS n_points, arg_min(v, snapshot_date) AS first_v, arg_max(v, snapshot_date) AS last_v
    FROM s GROUP BY city HAVING count(*) >= 2)
, peak AS (SELECT city, snapshot_date AS peak_date, v AS peak_value FROM s
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY v DESC, snapshot_date) = 1)
, trough AS (SELECT city, snapshot_date AS trough_date, v AS trough_value FROM s
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY v, snapshot_date) = 1)
, worst AS (SELECT city, snapshot_date AS worst_date, round(chg, 1) AS worst_pct FROM s WHERE chg IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY chg, snapshot_date) = 1)
SELECT a.city, a.n_points, round((a.last_v - a.first_v) * 100.0 / a.first_v, 1) AS cum_pct,
    p.peak_date, p.peak_value, t.trough_date, t.trough_value, w.worst_date, w.worst_pct,
    coalesce(r.longest, 0)::INTEGER AS longest_decline
FROM agg a JOIN peak p USING (city) JOIN trough t USING (city) LEFT JOIN worst w USING (city)
LEFT JOIN runs r USING (city)
