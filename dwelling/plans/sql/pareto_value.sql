-- Share of value in the dearest fifth.
, b AS (SELECT total_price_wan, row_number() OVER (ORDER BY total_price_wan DESC, hhid) AS rn,
                  count(*) OVER () AS n FROM listings WHERE city = :city)
SELECT floor(0.2 * count(*))::BIGINT AS n_top20, count(*) AS n_all,
    round(100.0 * sum(total_price_wan) FILTER (WHERE rn <= floor(0.2 * n)) / sum(total_price_wan), 1) AS top20_value_share
FROM b
