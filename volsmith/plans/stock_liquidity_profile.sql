-- Per stock over its book buckets: snapshots per bucket, mean spread, volume, share of buckets with trades.
WITH b AS (SELECT DISTINCT * FROM book_train),
t AS (SELECT DISTINCT * FROM trade_train),
bk AS (
  SELECT stock_id, time_id, count(*) AS ticks,
    avg((ask_price1 - bid_price1) / NULLIF((ask_price1 + bid_price1) / 2, 0)) AS spread,
    coalesce(sum(bid_size1 + ask_size1 + bid_size2 + ask_size2), 0) AS volume
  FROM b GROUP BY stock_id, time_id
),
tk AS (SELECT stock_id, time_id, count(*) AS prints FROM t GROUP BY stock_id, time_id)
SELECT bk.stock_id, count(*)::BIGINT AS buckets, avg(ticks) AS ticks_per_bucket, avg(spread) AS spread_mean,
  avg(volume) AS volume_per_bucket, count(tk.prints) / count(*) AS traded_share, avg(tk.prints) AS prints_per_traded_bucket
FROM bk LEFT JOIN tk USING (stock_id, time_id)
GROUP BY bk.stock_id
