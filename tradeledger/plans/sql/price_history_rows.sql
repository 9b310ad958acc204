-- Price-history rows appended by the counted cost adjustments.
WITH si AS (SELECT DISTINCT * FROM stock_item),
known AS (SELECT * FROM si WHERE sku IN (
  SELECT sku FROM si WHERE sku IS NOT NULL AND sku <> '' GROUP BY sku HAVING count(*) = 1)),
a AS (SELECT *, coalesce(cost_landed_delta, 0) AS dl, coalesce(cost_declared_delta, 0) AS dd
      FROM (SELECT DISTINCT ON (adjustment_id) * FROM cost_adjustment) WHERE item IN (SELECT sku FROM known)),
r AS (SELECT a.*, coalesce(k.cost_landed, 0) + sum(dl) OVER w AS cl, coalesce(k.cost_declared, 0) + sum(dd) OVER w AS cd,
             coalesce(list_max([e.idx FOR e IN k.price_history]), 0) AS base
      FROM a JOIN known k ON a.item = k.sku
      WINDOW w AS (PARTITION BY a.item ORDER BY adjusted_ts, adjustment_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
rows AS (SELECT *, 'PHYSICAL' AS cost_type, 1 AS ord, cl AS price FROM r WHERE coalesce(record_history, true) AND dl <> 0
         UNION ALL
         SELECT *, 'DECLARED', 2, cd FROM r WHERE coalesce(record_history, true) AND dd <> 0)
SELECT item AS sku, adjustment_id,
       CAST(base + row_number() OVER (PARTITION BY item ORDER BY adjusted_ts, adjustment_id, ord) AS INTEGER) AS idx,
       CAST(adjusted_ts AS DATE) AS date, coalesce(history_type, 'ADJUSTMENT') AS type, cost_type,
       CAST(price AS DECIMAL(38,6)) AS thb_unit_price,
       CAST(CASE WHEN exchange_rate = 0 THEN NULL ELSE exchange_rate END AS DECIMAL(38,6)) AS exchange_rate,
       CAST(CASE WHEN foreign_amount = 0 THEN NULL ELSE foreign_amount END AS DECIMAL(38,6)) AS foreign_amount,
       coalesce(is_temporary_rate, false) AS is_temporary_rate, source
FROM rows
