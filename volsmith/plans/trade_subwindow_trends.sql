-- Lines through six window totals of size and order count, trades rebased by the book.
WITH b AS (SELECT DISTINCT * FROM book_train),
t AS (SELECT DISTINCT * FROM trade_train),
o AS (SELECT stock_id, time_id, min(seconds_in_bucket) AS off FROM b GROUP BY stock_id, time_id),
r AS (
  SELECT t.*, CASE WHEN t.seconds_in_bucket - o.off BETWEEN 0 AND 599
                   THEN CAST(floor((t.seconds_in_bucket - o.off) / 100) AS INTEGER) END AS win
  FROM t LEFT JOIN o USING (stock_id, time_id)
),
k AS (SELECT DISTINCT stock_id, time_id FROM t),
g AS (SELECT k.stock_id, k.time_id, x.window FROM k CROSS JOIN (SELECT range::INTEGER AS window FROM range(6)) x),
v AS (
  SELECT g.stock_id, g.time_id, g.window::DOUBLE AS i,
    coalesce(sum(r.size), 0)::DOUBLE AS ys, coalesce(sum(r.order_count), 0)::DOUBLE AS yo
  FROM g LEFT JOIN r ON r.stock_id = g.stock_id AND r.time_id = g.time_id AND r.win = g.window
  GROUP BY g.stock_id, g.time_id, g.window
)
SELECT stock_id, time_id,
  regr_intercept(ys, i) + 3 * regr_slope(ys, i) AS trade_size_sum_intercept,
  regr_slope(ys, i) AS trade_size_sum_slope,
  greatest(regr_syy(ys, i) - regr_sxy(ys, i) * regr_sxy(ys, i) / regr_sxx(ys, i), 0) AS trade_size_sum_error,
  regr_intercept(yo, i) + 3 * regr_slope(yo, i) AS trade_order_count_sum_intercept,
  regr_slope(yo, i) AS trade_order_count_sum_slope,
  greatest(regr_syy(yo, i) - regr_sxy(yo, i) * regr_sxy(yo, i) / regr_sxx(yo, i), 0) AS trade_order_count_sum_error
FROM v GROUP BY stock_id, time_id
