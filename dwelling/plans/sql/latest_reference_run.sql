-- Latest encoded run not evaluated out of time.
, l AS (SELECT line_no, trim(regexp_replace(line, '^\x{feff}', '')) AS s FROM ledger_lines)
, o AS (SELECT line_no, s::JSON AS j FROM l WHERE json_valid(s) AND json_type(s::JSON) = 'OBJECT')
SELECT line_no, j->>'exp_id' AS exp_id, j->>'ts' AS ts, j->>'split' AS split,
    TRY_CAST(j->>'holdout_mae' AS DOUBLE) AS holdout_mae, TRY_CAST(j->>'holdout_mape_pct' AS DOUBLE) AS holdout_mape_pct,
    TRY_CAST(j->>'holdout_r2' AS DOUBLE) AS holdout_r2, TRY_CAST(j->>'n_train' AS BIGINT) AS n_train,
    TRY_CAST(j->>'n_test' AS BIGINT) AS n_test
FROM o WHERE j->>'features' = 'full+te' AND (j->>'split' IS NULL OR j->>'split' <> 'time')
ORDER BY line_no DESC LIMIT 1
