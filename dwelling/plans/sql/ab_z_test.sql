-- Two-sided pooled two-proportion z test per experiment.
, ev AS (SELECT DISTINCT ON (event_id) * FROM ab_exposures ORDER BY event_id)
, c AS (SELECT *, lower(regexp_replace(variant, '^\s+|\s+$', '', 'g')) AS v FROM ev)
, valid AS (SELECT * FROM c WHERE v IN ('control', 'treatment') AND converted IN (0, 1))
, arms AS (SELECT experiment,
        count(*) FILTER (WHERE v = 'control') AS n_control,
        coalesce(sum(converted) FILTER (WHERE v = 'control'), 0) AS conv_control,
        count(*) FILTER (WHERE v = 'treatment') AS n_treatment,
        coalesce(sum(converted) FILTER (WHERE v = 'treatment'), 0) AS conv_treatment
    FROM valid GROUP BY experiment)
, st AS (SELECT *, conv_control / nullif(n_control, 0) AS rate_control,
        conv_treatment / nullif(n_treatment, 0) AS rate_treatment,
        (conv_control + conv_treatment) / (n_control + n_treatment) AS pooled,
        n_control > 0 AND n_treatment > 0 AS both_arms
    FROM arms)
, zz AS (SELECT *, CASE WHEN both_arms THEN rate_treatment - rate_control END AS abs_lift,
        CASE WHEN both_arms THEN sqrt(pooled * (1 - pooled) * (1.0 / n_control + 1.0 / n_treatment)) END AS se
    FROM st)
, z AS (SELECT *, CASE WHEN se IS NULL THEN NULL WHEN se = 0 THEN 0.0 ELSE abs_lift / se END AS z FROM zz)
SELECT experiment, n_control, conv_control::BIGINT AS conv_control, n_treatment, conv_treatment::BIGINT AS conv_treatment,
    rate_control, rate_treatment, abs_lift, z, ((1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * exp(-(abs(z) / sqrt(2)) * (abs(z) / sqrt(2)) + (-1.26551223 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * (1.00002368 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * (0.37409196 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * (0.09678418 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * (-0.18628806 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * (0.27886807 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * (-1.13520398 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * (1.48851587 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * (-0.82215223 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * 0.17087277))))))))))) AS p_value,
    coalesce(((1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * exp(-(abs(z) / sqrt(2)) * (abs(z) / sqrt(2)) + (-1.26551223 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * (1.00002368 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * (0.37409196 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * (0.09678418 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * (-0.18628806 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * (0.27886807 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * (-1.13520398 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * (1.48851587 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * (-0.82215223 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * 0.17087277))))))))))) < 0.05, false) AS significant
FROM z
