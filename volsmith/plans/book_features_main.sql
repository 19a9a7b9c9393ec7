-- Main-variant book features for every labelled stock-bucket (trend level at i = 6).
WITH b AS (SELECT DISTINCT * FROM book_train),
w AS (
  SELECT *,
    (bid_price1 * ask_size1 + ask_price1 * bid_size1) / NULLIF(bid_size1 + ask_size1, 0) AS wap1,
    (bid_price2 * ask_size2 + ask_price2 * bid_size2) / NULLIF(bid_size2 + ask_size2, 0) AS wap2,
    (ask_price1 - bid_price1) / NULLIF((ask_price1 + bid_price1) / 2, 0) AS price_spread,
    (ask_price2 - bid_price2) / NULLIF((ask_price2 + bid_price2) / 2, 0) AS price_spread2,
    bid_price1 - bid_price2 AS bid_spread, ask_price1 - ask_price2 AS ask_spread,
    abs((bid_price1 - bid_price2) - (ask_price1 - ask_price2)) AS bid_ask_spread,
    bid_size1 + ask_size1 + bid_size2 + ask_size2 AS total_volume,
    abs(ask_size1 + ask_size2 - bid_size1 - bid_size2) AS volume_imbalance,
    seconds_in_bucket - min(seconds_in_bucket) OVER (PARTITION BY stock_id, time_id) AS rebased
  FROM b
),
r AS (
  SELECT *, abs(wap1 - wap2) AS wap_balance,
    CASE WHEN wap1 > 0 THEN ln(wap1) END - lag(CASE WHEN wap1 > 0 THEN ln(wap1) END) OVER o AS r1,
    CASE WHEN wap2 > 0 THEN ln(wap2) END - lag(CASE WHEN wap2 > 0 THEN ln(wap2) END) OVER o AS r2,
    wap1 * lag(wap1, 1) OVER o * lag(wap1, 2) OVER o * lag(wap1, 3) OVER o AS q1,
    wap2 * lag(wap2, 1) OVER o * lag(wap2, 2) OVER o * lag(wap2, 3) OVER o AS q2,
    CASE WHEN rebased BETWEEN 0 AND 599 THEN CAST(floor(rebased / 100) AS INTEGER) END AS win
  FROM w WINDOW o AS (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket)
),
a AS (
  SELECT stock_id, time_id,
    avg(wap1) AS wap1_mean,
    CASE WHEN count(*) >= 4 AND count(wap1) = count(*) THEN count(*) * pi() * pi() / 4 * sum(q1) END AS wap1_realized_quadpower_quarticity,
    count(DISTINCT wap1)::BIGINT AS wap1_count_unique,
    avg(wap2) AS wap2_mean,
    CASE WHEN count(*) >= 4 AND count(wap2) = count(*) THEN count(*) * pi() * pi() / 4 * sum(q2) END AS wap2_realized_quadpower_quarticity,
    count(DISTINCT wap2)::BIGINT AS wap2_count_unique,
    coalesce(sum(r1), 0) AS log_return1_sum, min(r1) AS log_return1_amin, max(r1) AS log_return1_amax,
    coalesce(sum(r2), 0) AS log_return2_sum,
    avg(wap_balance) AS wap_balance_mean, max(wap_balance) AS wap_balance_amax,
    avg(price_spread) AS price_spread_mean, max(price_spread) AS price_spread_amax,
    avg(price_spread2) AS price_spread2_mean, max(price_spread2) AS price_spread2_amax,
    avg(bid_spread) AS bid_spread_mean, max(bid_spread) AS bid_spread_amax,
    avg(ask_spread) AS ask_spread_mean, max(ask_spread) AS ask_spread_amax,
    avg(bid_ask_spread) AS bid_ask_spread_mean, max(bid_ask_spread) AS bid_ask_spread_amax,
    coalesce(sum(total_volume), 0)::BIGINT AS total_volume_sum, avg(volume_imbalance) AS volume_imbalance_mean
  FROM r GROUP BY stock_id, time_id
),
k AS (SELECT DISTINCT stock_id, time_id FROM b),
g AS (SELECT k.stock_id, k.time_id, x.window FROM k CROSS JOIN (SELECT range::INTEGER AS window FROM range(6)) x),
v AS (
  SELECT g.stock_id, g.time_id, g.window::DOUBLE AS i,
    sqrt(coalesce(sum(r.r1 * r.r1), 0)) AS y1, sqrt(coalesce(sum(r.r2 * r.r2), 0)) AS y2
  FROM g LEFT JOIN r ON r.stock_id = g.stock_id AND r.time_id = g.time_id AND r.win = g.window
  GROUP BY g.stock_id, g.time_id, g.window
),
t AS (
  SELECT stock_id, time_id,
    regr_intercept(y1, i) + 6 * regr_slope(y1, i) AS i1, regr_slope(y1, i) AS s1,
    greatest(regr_syy(y1, i) - regr_sxy(y1, i) * regr_sxy(y1, i) / regr_sxx(y1, i), 0) AS e1,
    regr_intercept(y2, i) + 6 * regr_slope(y2, i) AS i2, regr_slope(y2, i) AS s2,
    greatest(regr_syy(y2, i) - regr_sxy(y2, i) * regr_sxy(y2, i) / regr_sxx(y2, i), 0) AS e2
  FROM v GROUP BY stock_id, time_id
),
l AS (SELECT DISTINCT stock_id, time_id FROM vol_targets)
SELECT l.stock_id, l.time_id, a.wap1_mean, a.wap1_realized_quadpower_quarticity, a.wap1_count_unique,
  a.wap2_mean, a.wap2_realized_quadpower_quarticity, a.wap2_count_unique,
  a.log_return1_sum, a.log_return1_amin, a.log_return1_amax, a.log_return2_sum,
  a.wap_balance_mean, a.wap_balance_amax, a.price_spread_mean, a.price_spread_amax,
  a.price_spread2_mean, a.price_spread2_amax, a.bid_spread_mean, a.bid_spread_amax,
  a.ask_spread_mean, a.ask_spread_amax, a.bid_ask_spread_mean, a.bid_ask_spread_amax,
  a.total_volume_sum, a.volume_imbalance_mean,
  coalesce(t.i1, 0) AS log_return1_realized_volatility_intercept, coalesce(t.s1, 0) AS log_return1_realized_volatility_slope,
  coalesce(t.e1, 0) AS log_return1_realized_volatility_error, coalesce(t.i2, 0) AS log_return2_realized_volatility_intercept,
  coalesce(t.s2, 0) AS log_return2_realized_volatility_slope, coalesce(t.e2, 0) AS log_return2_realized_volatility_error
FROM l LEFT JOIN a USING (stock_id, time_id) LEFT JOIN t USING (stock_id, time_id)
