-- Non-empty links whose target does not exist.
WITH q AS (SELECT DISTINCT ON (name) * FROM quotation),
so AS (SELECT DISTINCT ON (name) * FROM sales_order),
po AS (SELECT DISTINCT ON (name) * FROM purchase_order),
dn AS (SELECT DISTINCT ON (name) * FROM delivery_note),
g AS (SELECT DISTINCT ON (name) * FROM customs_gap),
cust AS (SELECT name FROM party WHERE party_type = 'Customer'),
supp AS (SELECT name FROM party WHERE party_type = 'Supplier'),
skus AS (SELECT sku FROM stock_item WHERE sku IS NOT NULL AND sku <> ''),
links(table_name, name, idx, field, value, target) AS (
  SELECT 'quotation', name, NULL::INTEGER, 'customer', customer, 'cust' FROM q
  UNION ALL SELECT 'sales_order', name, NULL, 'customer', customer, 'cust' FROM so
  UNION ALL SELECT 'delivery_note', name, NULL, 'customer', customer, 'cust' FROM dn
  UNION ALL SELECT 'purchase_order', name, NULL, 'supplier', supplier, 'supp' FROM po
  UNION ALL SELECT 'sales_order', name, NULL, 'quote', quote, 'quotation' FROM so
  UNION ALL SELECT 'delivery_note', name, NULL, 'sales_order', sales_order, 'sales_order' FROM dn
  UNION ALL SELECT 'purchase_order', name, NULL, 'parent_po', parent_po, 'purchase_order' FROM po
  UNION ALL SELECT 'quotation', name, NULL, 'amended_from', amended_from, 'quotation' FROM q
  UNION ALL SELECT 'sales_order', name, NULL, 'amended_from', amended_from, 'sales_order' FROM so
  UNION ALL SELECT 'purchase_order', name, NULL, 'amended_from', amended_from, 'purchase_order' FROM po
  UNION ALL SELECT 'delivery_note', name, NULL, 'amended_from', amended_from, 'delivery_note' FROM dn
  UNION ALL SELECT 'quotation', name, l.idx, 'item', l.item, 'sku' FROM (SELECT name, unnest(lines) AS l FROM q)
  UNION ALL SELECT 'sales_order', name, l.idx, 'item', l.item, 'sku' FROM (SELECT name, unnest(lines) AS l FROM so)
  UNION ALL SELECT 'purchase_order', name, l.idx, 'item', l.item, 'sku' FROM (SELECT name, unnest(lines) AS l FROM po)
  UNION ALL SELECT 'delivery_note', name, l.idx, 'item', l.item, 'sku' FROM (SELECT name, unnest(lines) AS l FROM dn)
  UNION ALL SELECT 'customs_gap', name, NULL, 'product', product, 'sku' FROM g
  UNION ALL SELECT 'customs_gap', name, NULL, 'shipment', shipment, 'shipment' FROM g
  UNION ALL SELECT 'customs_gap', name, NULL, 'po', po, 'purchase_order' FROM g)
SELECT table_name, name, idx, field, value FROM links
WHERE value IS NOT NULL AND value <> '' AND NOT (
     (target = 'cust' AND value IN (SELECT name FROM cust))
  OR (target = 'supp' AND value IN (SELECT name FROM supp))
  OR (target = 'sku' AND value IN (SELECT sku FROM skus))
  OR (target = 'quotation' AND value IN (SELECT name FROM quotation))
  OR (target = 'sales_order' AND value IN (SELECT name FROM sales_order))
  OR (target = 'purchase_order' AND value IN (SELECT name FROM purchase_order))
  OR (target = 'delivery_note' AND value IN (SELECT name FROM delivery_note))
  OR (target = 'shipment' AND value IN (SELECT name FROM shipment)))
