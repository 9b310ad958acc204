-- The four largest cost deviations with severity on the signed deviation.
WITH si AS (SELECT DISTINCT * FROM stock_item),
known AS (SELECT * FROM si WHERE sku IN (
  SELECT sku FROM si WHERE sku IS NOT NULL AND sku <> '' GROUP BY sku HAVING count(*) = 1)),
d AS (SELECT *, row_number() OVER (ORDER BY abs(CAST(cost_landed - cost_declared AS DOUBLE) / CAST(cost_declared AS DOUBLE)) DESC, sku) AS rank
      FROM known WHERE cost_declared > 0 AND cost_landed IS NOT NULL
        AND abs(cost_landed - cost_declared) * 100 > cost_declared * 10)
SELECT CAST(rank AS INTEGER) AS rank, sku, item_name,
       CAST(round(CAST(cost_landed - cost_declared AS DECIMAL(38,10)) * 100 / cost_declared, 1) AS DECIMAL(10,1)) AS deviation_pct,
       CASE WHEN (cost_landed - cost_declared) * 5 > cost_declared THEN 'critical' ELSE 'high' END AS severity
FROM d WHERE rank <= 4
