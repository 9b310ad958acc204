-- Per known item: both tracks' quantity, cost and value, their gaps, percentage and severity.
WITH si AS (SELECT DISTINCT * FROM stock_item),
known AS (SELECT * FROM si WHERE sku IN (
  SELECT sku FROM si WHERE sku IS NOT NULL AND sku <> '' GROUP BY sku HAVING count(*) = 1)),
v AS (SELECT *, CAST(CAST(coalesce(stock_physical, 0) AS DECIMAL(38,6)) * coalesce(cost_landed, 0) AS DECIMAL(38,6)) AS phys_val,
             CAST(CAST(coalesce(stock_declared, 0) AS DECIMAL(38,6)) * coalesce(cost_declared, 0) AS DECIMAL(38,6)) AS decl_val
      FROM known),
p AS (SELECT *, CAST(CASE WHEN phys_val = 0 THEN 0
                          ELSE round(CAST(phys_val - decl_val AS DECIMAL(38,12)) * 100 / phys_val, 1) END AS DECIMAL(10,1)) AS gap_pct
      FROM v)
SELECT sku, item_name, CAST(coalesce(stock_physical, 0) AS DECIMAL(38,6)) AS stock_physical,
       CAST(coalesce(stock_declared, 0) AS DECIMAL(38,6)) AS stock_declared,
       CAST(coalesce(stock_physical, 0) - coalesce(stock_declared, 0) AS DECIMAL(38,6)) AS qty_gap,
       cost_landed, cost_declared, phys_val, decl_val, CAST(phys_val - decl_val AS DECIMAL(38,6)) AS val_gap,
       gap_pct, CASE WHEN gap_pct > 15 THEN 'critical' WHEN gap_pct > 5 THEN 'high' ELSE 'ok' END AS severity
FROM p
