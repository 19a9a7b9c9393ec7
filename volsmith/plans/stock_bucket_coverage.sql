-- Per stock: buckets present, universe size, completeness and distinct rows.
WITH b AS (SELECT DISTINCT * FROM book_train),
u AS (SELECT count(DISTINCT time_id) AS n FROM b)
SELECT stock_id, count(DISTINCT time_id)::BIGINT AS buckets, any_value(u.n)::BIGINT AS universe_buckets,
  count(DISTINCT time_id) = any_value(u.n) AS complete, count(*)::BIGINT AS book_rows
FROM b CROSS JOIN u GROUP BY stock_id
