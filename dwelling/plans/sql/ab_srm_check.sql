-- Sample-ratio chi-square of distinct visitors per arm (1 degree of freedom).
, ev AS (SELECT DISTINCT ON (event_id) * FROM ab_exposures ORDER BY event_id)
, c AS (SELECT *, lower(regexp_replace(variant, '^\s+|\s+$', '', 'g')) AS v FROM ev)
, valid AS (SELECT * FROM c WHERE v IN ('control', 'treatment') AND converted IN (0, 1))
, per AS (SELECT experiment,
        count(DISTINCT visitor_id) FILTER (WHERE v = 'control') AS n_control,
        count(DISTINCT visitor_id) FILTER (WHERE v = 'treatment') AS n_treatment
    FROM valid GROUP BY experiment)
, ch AS (SELECT *, (n_control - (n_control + n_treatment) * 0.5) ^ 2 / ((n_control + n_treatment) * 0.5)
        + (n_treatment - (n_control + n_treatment) * 0.5) ^ 2 / ((n_control + n_treatment) * 0.5) AS chi2 FROM per)
SELECT experiment, n_control, n_treatment, chi2,
    CASE WHEN chi2 <= 0 THEN 1.0 ELSE ((1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * exp(-(sqrt(chi2 / 2)) * (sqrt(chi2 / 2)) + (-1.26551223 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * (1.00002368 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * (0.37409196 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * (0.09678418 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * (-0.18628806 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * (0.27886807 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * (-1.13520398 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * (1.48851587 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * (-0.82215223 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * 0.17087277))))))))))) END AS p_value,
    coalesce(CASE WHEN chi2 <= 0 THEN 1.0 ELSE ((1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * exp(-(sqrt(chi2 / 2)) * (sqrt(chi2 / 2)) + (-1.26551223 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * (1.00002368 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * (0.37409196 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * (0.09678418 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * (-0.18628806 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * (0.27886807 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * (-1.13520398 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * (1.48851587 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * (-0.82215223 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * 0.17087277))))))))))) END < 0.05, false) AS mismatched
FROM ch
