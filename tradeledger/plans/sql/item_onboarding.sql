-- Item master after onboarding: known items kept, new items numbered, defaults filled;
-- SKUs on rows that differ are left out.
WITH si AS (SELECT DISTINCT * FROM stock_item),
known AS (SELECT * FROM si WHERE sku IN (
  SELECT sku FROM si WHERE sku IS NOT NULL AND sku <> '' GROUP BY sku HAVING count(*) = 1)),
new AS (SELECT *, concat_ws('-',
          coalesce(nullif(upper(substr(regexp_replace(coalesce(supplier, ''), '[^\p{L}\p{N}]', '', 'g'), 1, 3)), ''), 'GEN'),
          coalesce(nullif(upper(substr(regexp_replace(coalesce(category, ''), '[^\p{L}\p{N}]', '', 'g'), 1, 3)), ''), 'GEN'),
          coalesce(nullif(upper(substr(regexp_replace(coalesce(sub_category, ''), '[^\p{L}\p{N}]', '', 'g'), 1, 3)), ''), 'GEN')) AS prefix
        FROM si WHERE sku IS NULL OR sku = ''),
last AS (SELECT regexp_extract(sku, '^(.+)-([0-9]+)$', 1) AS prefix,
                max(CAST(regexp_extract(sku, '^(.+)-([0-9]+)$', 2) AS DECIMAL(38,0))) AS n
         FROM stock_item WHERE regexp_matches(sku, '^(.+)-([0-9]+)$') GROUP BY 1),
r AS (SELECT new.*, CAST(coalesce(last.n, 0) + row_number() OVER (
        PARTITION BY new.prefix ORDER BY modified, item_name, customs_name, hs_code, category, sub_category, supplier,
                                         source_currency, source_price, weight_kg, stock_physical, stock_declared,
                                         cost_landed, cost_declared, overhead_pct, markup_multiplier) AS BIGINT) AS n
      FROM new LEFT JOIN last ON last.prefix = new.prefix),
allrows AS (
  SELECT sku, item_name, supplier, stock_physical, stock_declared, markup_multiplier, false AS new FROM known
  UNION ALL
  SELECT prefix || '-' || lpad(CAST(n AS VARCHAR), CAST(greatest(4, length(CAST(n AS VARCHAR))) AS INTEGER), '0'),
         item_name, supplier, stock_physical, stock_declared, markup_multiplier, true FROM r)
SELECT sku, item_name, supplier, CAST(coalesce(stock_physical, 0) AS DECIMAL(38,6)) AS stock_physical,
       CAST(coalesce(stock_declared, 0) AS DECIMAL(38,6)) AS stock_declared,
       CAST(CASE WHEN markup_multiplier IS NULL OR markup_multiplier = 0 THEN 1.0 ELSE markup_multiplier END AS DECIMAL(38,6)) AS markup_multiplier,
       new
FROM allrows
