-- Whole-inventory value on both tracks over distinct item rows.
WITH si AS (SELECT DISTINCT * FROM stock_item),
s AS (SELECT CAST(coalesce(sum(CAST(coalesce(stock_physical, 0) AS DECIMAL(38,6)) * coalesce(cost_landed, 0)), 0) AS DECIMAL(38,6)) AS phys_val,
             CAST(coalesce(sum(CAST(coalesce(stock_declared, 0) AS DECIMAL(38,6)) * coalesce(cost_declared, 0)), 0) AS DECIMAL(38,6)) AS decl_val,
             CAST(coalesce(sum(coalesce(stock_physical, 0)), 0) AS DECIMAL(38,6)) AS phys_qty FROM si),
p AS (SELECT *, CAST(phys_val - decl_val AS DECIMAL(38,6)) AS gap,
             CAST(CASE WHEN phys_val = 0 THEN 0
                       ELSE round(CAST(phys_val - decl_val AS DECIMAL(38,12)) * 100 / phys_val, 1) END AS DECIMAL(10,1)) AS gap_pct
      FROM s)
SELECT phys_val, decl_val, phys_qty, gap, gap_pct,
       CASE WHEN gap_pct > 15 THEN 'critical' WHEN gap_pct > 5 THEN 'high' ELSE 'ok' END AS severity
FROM p
