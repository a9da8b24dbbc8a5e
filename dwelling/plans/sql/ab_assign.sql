-- Hash assignment per visitor and mismatches with the logged arm.
, ev AS (SELECT DISTINCT ON (event_id) * FROM ab_exposures ORDER BY event_id)
, a AS (SELECT *, lower(regexp_replace(variant, '^\s+|\s+$', '', 'g')) AS v,
        CASE WHEN ('0x' || right(md5(experiment || ':' || visitor_id), 1))::INTEGER % 2 = 1
             THEN 'treatment' ELSE 'control' END AS assigned
    FROM ev)
SELECT experiment, visitor_id, any_value(assigned) AS assigned, count(*) AS n_events,
    count(*) FILTER (WHERE v IN ('control', 'treatment') AND v <> assigned) AS n_mismatch
FROM a GROUP BY experiment, visitor_id
