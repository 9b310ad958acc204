-- Known items more than 10 percent off their declared cost, ranked by absolute deviation.
WITH si AS (SELECT DISTINCT * FROM stock_item),
known AS (SELECT * FROM si WHERE sku IN (
  SELECT sku FROM si WHERE sku IS NOT NULL AND sku <> '' GROUP BY sku HAVING count(*) = 1)),
d AS (SELECT sku, item_name, 100 * CAST(cost_landed - cost_declared AS DOUBLE) / CAST(cost_declared AS DOUBLE) AS deviation_pct
      FROM known
      WHERE cost_declared > 0 AND cost_landed IS NOT NULL
        AND abs(cost_landed - cost_declared) * 100 > cost_declared * 10)
SELECT sku, item_name, deviation_pct,
       CAST(row_number() OVER (ORDER BY abs(deviation_pct) DESC, sku) AS INTEGER) AS rank
FROM d
