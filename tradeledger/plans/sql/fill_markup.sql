-- Markup multiplier of every known item, null or zero replaced by the default 1.0.
WITH si AS (SELECT DISTINCT * FROM stock_item),
known AS (SELECT * FROM si WHERE sku IN (
  SELECT sku FROM si WHERE sku IS NOT NULL AND sku <> '' GROUP BY sku HAVING count(*) = 1))
SELECT sku,
       CAST(CASE WHEN markup_multiplier IS NULL OR markup_multiplier = 0 THEN 1.0
                 ELSE markup_multiplier END AS DECIMAL(38,6)) AS markup_multiplier,
       (markup_multiplier IS NULL OR markup_multiplier = 0) AS filled
FROM known
