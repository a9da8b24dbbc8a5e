-- Share of visitors per assigned arm who come back within 24 hours. The p value is left to the z test's own statement.
, ev AS (SELECT DISTINCT ON (event_id) * FROM ab_exposures ORDER BY event_id)
, gaps AS (SELECT experiment, visitor_id, ts - lag(ts) OVER (PARTITION BY experiment, visitor_id ORDER BY ts) AS gap FROM ev)
, v AS (SELECT experiment, visitor_id, coalesce(min(gap) <= INTERVAL 24 HOURS, false) AS engaged,
        ('0x' || right(md5(experiment || ':' || visitor_id), 1))::INTEGER % 2 = 1 AS treated FROM gaps GROUP BY ALL)
, n AS (SELECT experiment, count(*) FILTER (WHERE NOT treated) AS n_control,
        count(*) FILTER (WHERE NOT treated AND engaged) AS engaged_control,
        count(*) FILTER (WHERE treated) AS n_treatment, count(*) FILTER (WHERE treated AND engaged) AS engaged_treatment
    FROM v GROUP BY experiment)
, r AS (SELECT *, engaged_control / nullif(n_control, 0) AS rate_control, engaged_treatment / nullif(n_treatment, 0) AS rate_treatment FROM n)
, se AS (SELECT *, rate_treatment - rate_control AS abs_lift,
        1.959964 * sqrt(rate_control * (1 - rate_control) / n_control + rate_treatment * (1 - rate_treatment) / n_treatment) AS half FROM r)
SELECT experiment, n_control, engaged_control, n_treatment, engaged_treatment, rate_control, rate_treatment, abs_lift,
    abs_lift - half AS ci_low, abs_lift + half AS ci_high
FROM se
