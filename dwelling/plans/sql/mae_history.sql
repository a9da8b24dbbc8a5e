-- Holdout MAE per well-formed ledger run.
, l AS (SELECT line_no, trim(regexp_replace(line, '^\x{feff}', '')) AS s FROM ledger_lines)
, o AS (SELECT line_no, s::JSON AS j FROM l WHERE json_valid(s) AND json_type(s::JSON) = 'OBJECT')
, r AS (SELECT line_no, j->>'ts' AS ts, j->>'exp_id' AS exp_id, TRY_CAST(j->>'holdout_mae' AS DOUBLE) AS mae FROM o)
, k AS (SELECT * FROM r WHERE mae IS NOT NULL)
SELECT line_no, ts, exp_id, mae,
    CASE WHEN first_mae <> 0 THEN (mae / first_mae - 1) * 100 END AS change_from_first_pct
FROM k, (SELECT mae AS first_mae FROM k ORDER BY line_no LIMIT 1)
