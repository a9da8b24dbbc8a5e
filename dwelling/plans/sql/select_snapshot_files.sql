-- Largest file of each required date, and every non-empty file.
, f AS (SELECT file_name, size_bytes, split_part(file_name, '__', 1) AS city,
        TRY_STRPTIME(regexp_extract(file_name, '([0-9]{8})', 1), '%Y%m%d')::DATE AS snapshot_date
    FROM crawl_files WHERE ends_with(file_name, '.csv'))
, want AS (SELECT DISTINCT city, snapshot_date FROM snapshot_plan)
SELECT 'dates' AS mode, city, snapshot_date, file_name, size_bytes FROM (
    SELECT f.*, row_number() OVER (PARTITION BY f.city, f.snapshot_date ORDER BY size_bytes DESC, file_name) AS rn
    FROM f JOIN want USING (city, snapshot_date) WHERE f.snapshot_date IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT 'all', city, snapshot_date, file_name, size_bytes FROM f WHERE snapshot_date IS NOT NULL AND size_bytes > 0
