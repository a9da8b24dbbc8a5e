-- Kaplan-Meier estimate of the days that homes stay listed.
, dates AS (SELECT DISTINCT city, snapshot_date FROM listings_all),
spans AS (
  SELECT l.city, l.district, first_seen > (SELECT min(snapshot_date) FROM dates d WHERE d.city = l.city) AS known,
         (SELECT min(snapshot_date) FROM dates d WHERE d.city = l.city AND snapshot_date > last_seen) AS gone, first_seen, last_seen
  FROM listings l),
days AS (SELECT *, date_diff('day', first_seen, coalesce(gone, last_seen)) AS days FROM spans),
steps AS (
  SELECT d.city, d.district, d.days, 1 - d.n::DOUBLE / (SELECT count(*) FROM days r WHERE r.known AND r.city = d.city
         AND r.district IS NOT DISTINCT FROM d.district AND r.days >= d.days) AS staying
  FROM (SELECT city, district, days, count(*) AS n FROM days WHERE known AND gone IS NOT NULL GROUP BY ALL) d),
curve AS (
  SELECT a.city, a.district, a.days, product(b.staying) AS listed
  FROM steps a JOIN steps b ON a.city = b.city AND a.district IS NOT DISTINCT FROM b.district AND b.days <= a.days GROUP BY ALL)
SELECT city, district, count(*) AS n_listings, count(*) FILTER (known) AS n_known, count(gone) FILTER (known) AS n_left,
       (SELECT min(days) FROM curve c WHERE c.city = d.city AND c.district IS NOT DISTINCT FROM d.district AND listed <= 0.5 + 1e-9)::INT AS median_days,
       CASE WHEN n_known > 0 THEN coalesce((SELECT min(listed) FROM curve c WHERE c.city = d.city AND c.district IS NOT DISTINCT FROM d.district AND days <= 90), 1) END AS listed_90,
       CASE WHEN n_known > 0 THEN coalesce((SELECT min(listed) FROM curve c WHERE c.city = d.city AND c.district IS NOT DISTINCT FROM d.district AND days <= 180), 1) END AS listed_180
FROM days d GROUP BY city, district
