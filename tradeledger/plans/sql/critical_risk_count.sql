-- The Admin risk banner: expiring gaps (at most five) plus cost deviations.
WITH g AS (SELECT DISTINCT ON (name) * FROM customs_gap),
si AS (SELECT DISTINCT * FROM stock_item),
known AS (SELECT * FROM si WHERE sku IN (
  SELECT sku FROM si WHERE sku IS NOT NULL AND sku <> '' GROUP BY sku HAVING count(*) = 1)),
c AS (SELECT least(5, (SELECT count(*) FROM g WHERE (status IS NULL OR status <> 'Resolved')
                         AND deadline IS NOT NULL AND deadline < DATE '2025-12-31' + 7)) AS expiring,
             (SELECT count(*) FROM known WHERE cost_declared > 0 AND cost_landed IS NOT NULL
                AND abs(cost_landed - cost_declared) * 100 > cost_declared * 10) AS deviations)
SELECT expiring, deviations, expiring + deviations AS total,
       CASE WHEN expiring + deviations = 0 THEN 'ok' ELSE 'critical' END AS severity
FROM c
