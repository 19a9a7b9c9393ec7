-- The book carried forward onto rebased seconds 0..599 of each stock-bucket.
WITH b AS (SELECT DISTINCT * FROM book_train),
r AS (SELECT *, seconds_in_bucket - min(seconds_in_bucket) OVER (PARTITION BY stock_id, time_id) AS rebased FROM b),
k AS (SELECT DISTINCT stock_id, time_id FROM b),
g AS (SELECT stock_id, time_id, s.range::INTEGER AS second FROM k CROSS JOIN range(600) s),
m AS (
  SELECT g.stock_id, g.time_id, g.second, max(r.rebased) AS src
  FROM g JOIN r ON r.stock_id = g.stock_id AND r.time_id = g.time_id AND r.rebased <= g.second
  GROUP BY g.stock_id, g.time_id, g.second
)
SELECT m.stock_id, m.time_id, m.second, r.bid_price1, r.ask_price1, r.bid_price2, r.ask_price2,
  r.bid_size1, r.ask_size1, r.bid_size2, r.ask_size2
FROM m JOIN r ON r.stock_id = m.stock_id AND r.time_id = m.time_id AND r.rebased = m.src
