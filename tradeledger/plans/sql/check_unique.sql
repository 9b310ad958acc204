-- Keys shared by two or more different rows.
SELECT 'stock_item' AS table_name, sku AS key, count(*) AS rows
FROM (SELECT DISTINCT * FROM stock_item) WHERE sku IS NOT NULL AND sku <> '' GROUP BY sku HAVING count(*) > 1
UNION ALL
SELECT lower(party_type), name, count(*) FROM (SELECT DISTINCT * FROM party)
WHERE party_type IN ('Customer', 'Supplier') GROUP BY party_type, name HAVING count(*) > 1
UNION ALL
SELECT 'customs_gap', concat_ws('|', product, shipment, po), count(*) FROM (SELECT DISTINCT * FROM customs_gap)
GROUP BY product, shipment, po HAVING count(*) > 1
