-- Rows repaired per stage.
SELECT s.stage, coalesce(n, 0) AS n_rows
FROM (VALUES ('by_bizcircle'), ('by_community'), ('other')) s(stage)
LEFT JOIN (SELECT stage, count(*) AS n FROM repaired WHERE stage IS NOT NULL GROUP BY stage) r USING (stage)
