-- Prepared gaps: customs name from the item, default deadline and quantities, duplicate keys.
WITH g AS (SELECT DISTINCT ON (name) * FROM customs_gap),
si AS (SELECT DISTINCT * FROM stock_item),
known AS (SELECT * FROM si WHERE sku IN (
  SELECT sku FROM si WHERE sku IS NOT NULL AND sku <> '' GROUP BY sku HAVING count(*) = 1))
SELECT g.name, g.product,
       CASE WHEN g.general_name IS NULL OR g.general_name = '' THEN k.customs_name ELSE g.general_name END AS general_name,
       coalesce(g.deadline, DATE '2025-12-31' + 30) AS deadline,
       CAST(coalesce(g.resolved_qty, 0) AS DECIMAL(38,6)) AS resolved_qty,
       coalesce(g.status, 'Pending') AS status,
       count(*) OVER (PARTITION BY g.product, g.shipment, g.po) > 1 AS duplicate_key
FROM g LEFT JOIN known k ON g.product = k.sku
