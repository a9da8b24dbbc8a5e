-- Required dates without a non-empty csv file.
, f AS (SELECT file_name, size_bytes, split_part(file_name, '__', 1) AS city,
        TRY_STRPTIME(regexp_extract(file_name, '([0-9]{8})', 1), '%Y%m%d')::DATE AS snapshot_date
    FROM crawl_files)
SELECT p.city, p.snapshot_date,
    (SELECT count(*) FROM f WHERE f.city = p.city AND f.snapshot_date = p.snapshot_date) AS n_files_any
FROM (SELECT DISTINCT city, snapshot_date FROM snapshot_plan) p
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.city = p.city AND f.snapshot_date = p.snapshot_date
                  AND ends_with(f.file_name, '.csv') AND f.size_bytes > 0)
