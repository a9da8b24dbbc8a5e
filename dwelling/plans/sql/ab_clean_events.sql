-- Distinct events with normalised variants and status.
, ev AS (SELECT DISTINCT ON (event_id) * FROM ab_exposures ORDER BY event_id)
, c AS (SELECT *, lower(regexp_replace(variant, '^\s+|\s+$', '', 'g')) AS v FROM ev)
SELECT event_id, experiment, visitor_id, timezone('UTC', ts) AS ts,
    CASE WHEN v IN ('control', 'treatment') THEN v END AS variant, converted, district,
    CASE WHEN v IS NULL OR v NOT IN ('control', 'treatment') THEN 'unknown_variant'
         WHEN converted IS NULL OR converted NOT IN (0, 1) THEN 'missing_outcome'
         ELSE 'valid' END AS status
FROM c
