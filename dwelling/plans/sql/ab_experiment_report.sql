-- Full A/B readout per experiment.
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
, zt AS (SELECT experiment, n_control, conv_control::BIGINT AS conv_control, n_treatment, conv_treatment::BIGINT AS conv_treatment,
    rate_control, rate_treatment, abs_lift, z, ((1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * exp(-(abs(z) / sqrt(2)) * (abs(z) / sqrt(2)) + (-1.26551223 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * (1.00002368 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * (0.37409196 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * (0.09678418 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * (-0.18628806 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * (0.27886807 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * (-1.13520398 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * (1.48851587 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * (-0.82215223 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * 0.17087277))))))))))) AS p_value,
    coalesce(((1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * exp(-(abs(z) / sqrt(2)) * (abs(z) / sqrt(2)) + (-1.26551223 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * (1.00002368 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * (0.37409196 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * (0.09678418 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * (-0.18628806 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * (0.27886807 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * (-1.13520398 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * (1.48851587 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * (-0.82215223 + (1.0 / (1.0 + 0.5 * (abs(z) / sqrt(2)))) * 0.17087277))))))))))) < 0.05, false) AS significant
FROM z)
, per AS (SELECT experiment,
        count(DISTINCT visitor_id) FILTER (WHERE v = 'control') AS n_control,
        count(DISTINCT visitor_id) FILTER (WHERE v = 'treatment') AS n_treatment
    FROM valid GROUP BY experiment)
, ch AS (SELECT *, (n_control - (n_control + n_treatment) * 0.5) ^ 2 / ((n_control + n_treatment) * 0.5)
        + (n_treatment - (n_control + n_treatment) * 0.5) ^ 2 / ((n_control + n_treatment) * 0.5) AS chi2 FROM per)
, sr AS (SELECT experiment, n_control, n_treatment, chi2,CASE WHEN chi2 <= 0 THEN 1.0 ELSE ((1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * exp(-(sqrt(chi2 / 2)) * (sqrt(chi2 / 2)) + (-1.26551223 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * (1.00002368 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * (0.37409196 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * (0.09678418 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * (-0.18628806 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * (0.27886807 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * (-1.13520398 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * (1.48851587 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * (-0.82215223 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * 0.17087277))))))))))) END AS p_value,
    coalesce(CASE WHEN chi2 <= 0 THEN 1.0 ELSE ((1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * exp(-(sqrt(chi2 / 2)) * (sqrt(chi2 / 2)) + (-1.26551223 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * (1.00002368 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * (0.37409196 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * (0.09678418 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * (-0.18628806 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * (0.27886807 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * (-1.13520398 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * (1.48851587 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * (-0.82215223 + (1.0 / (1.0 + 0.5 * (sqrt(chi2 / 2)))) * 0.17087277))))))))))) END < 0.05, false) AS mismatched
FROM ch)
, ss AS (SELECT experiment, avg(converted) AS p FROM valid WHERE v = 'control' GROUP BY experiment)
, need AS (SELECT experiment, CASE WHEN p > 0 AND p + 0.02 < 1 THEN ceil(pow(
        1.959963984540054 * sqrt(2 * ((2 * p + 0.02) / 2) * (1 - (2 * p + 0.02) / 2))
        + 0.8416212335729143 * sqrt(p * (1 - p) + (p + 0.02) * (1 - (p + 0.02))), 2) / (0.02 * 0.02))::BIGINT END AS n_per_arm_needed
    FROM ss)
, raw AS (SELECT experiment, count(*) AS n_raw FROM ab_exposures GROUP BY experiment)
, cl AS (SELECT experiment, count(*) AS n_events,
        count(*) FILTER (WHERE NOT (v IN ('control', 'treatment') AND converted IN (0, 1)) OR v IS NULL OR converted IS NULL) AS n_quarantined
    FROM c GROUP BY experiment)
SELECT raw.experiment, n_raw, n_events, n_quarantined, coalesce(sr.mismatched, false) AS mismatched,
    zt.z, zt.p_value, coalesce(zt.significant, false) AS significant, need.n_per_arm_needed,
    coalesce(sr.n_control >= need.n_per_arm_needed AND sr.n_treatment >= need.n_per_arm_needed, false) AS enough_sample
FROM raw LEFT JOIN cl USING (experiment) LEFT JOIN sr USING (experiment) LEFT JOIN zt USING (experiment)
LEFT JOIN need USING (experiment)
