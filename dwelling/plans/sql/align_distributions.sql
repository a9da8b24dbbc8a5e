-- Live district counts against the training distribution.
, obs AS (SELECT district, count(*) AS observed FROM prediction_log WHERE district IS NOT NULL GROUP BY 1)
, trn AS (SELECT district, count(*) AS train_n FROM listings WHERE city = :city GROUP BY 1)
, j AS (SELECT coalesce(o.district, t.district) AS district, coalesce(observed, 0) AS observed,
        coalesce(train_n, 0) AS train_n FROM obs o FULL JOIN trn t ON o.district = t.district)
SELECT district, observed, train_n, round(train_n / sum(train_n) OVER (), 4) AS train_share,
    round(train_n / sum(train_n) OVER () * sum(observed) OVER () / sum(observed) OVER (), 4) AS expected_share,
    train_n > 0 AS in_train
FROM j
