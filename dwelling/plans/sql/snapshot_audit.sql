-- Raw, duplicate and clean counts per file.
SELECT r.source_file, split_part(r.source_file, '__', 1) AS city,
    strptime(regexp_extract(r.source_file, '([0-9]{8})', 1), '%Y%m%d')::DATE AS snapshot_date,
    r.rows_raw, r.n_null_id, r.rows_raw - r.n_null_id - coalesce(u.n_unique, 0) AS n_duplicates,
    coalesce(c.rows_clean, 0) AS rows_clean,
    round(1 - coalesce(c.rows_clean, 0) / greatest(coalesce(u.n_unique, 0), 1), 4) AS dropped_ratio
FROM (SELECT source_file, count(*) AS rows_raw, count(*) FILTER (WHERE hhid_n IS NULL) AS n_null_id
      FROM typed_src GROUP BY ALL) r
LEFT JOIN (SELECT source_file, count(DISTINCT hhid_n) AS n_unique FROM typed_src GROUP BY ALL) u USING (source_file)
LEFT JOIN (SELECT source_file, count(*) AS rows_clean FROM clean GROUP BY ALL) c USING (source_file)
