-- Visitors per arm from each segment's control conversion.
, ev AS (SELECT DISTINCT ON (event_id) * FROM ab_exposures ORDER BY event_id)
, c AS (SELECT *, lower(regexp_replace(variant, '^\s+|\s+$', '', 'g')) AS v FROM ev)
, s AS (SELECT experiment, district, count(*) AS n_control, avg(converted) AS p
    FROM c WHERE v = 'control' AND converted IN (0, 1) GROUP BY experiment, district)
SELECT experiment, district, n_control, p AS p_baseline,
    CASE WHEN p > 0 AND p + 0.02 < 1 THEN ceil(pow(
        1.959963984540054 * sqrt(2 * ((2 * p + 0.02) / 2) * (1 - (2 * p + 0.02) / 2))
        + 0.8416212335729143 * sqrt(p * (1 - p) + (p + 0.02) * (1 - (p + 0.02))), 2) / (0.02 * 0.02))::BIGINT END AS n_per_arm
FROM s
