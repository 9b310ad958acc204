-- Every rule a delivery note breaks.
WITH d AS (SELECT DISTINCT ON (name) * FROM delivery_note),
l AS (SELECT name, unnest(lines) AS l FROM d),
v(name, idx, rule) AS (
  SELECT name, NULL::INTEGER, 'no_lines' FROM d WHERE lines IS NULL OR len(lines) = 0
  UNION ALL SELECT name, NULL, 'status_domain' FROM d
    WHERE status IS NOT NULL AND status NOT IN ('Picked', 'Shipped', 'Delivered')
  UNION ALL SELECT name, NULL, 'unknown_customer' FROM d
    WHERE customer NOT IN (SELECT name FROM party WHERE party_type = 'Customer')
  UNION ALL SELECT name, NULL, 'sales_order_required' FROM d
    WHERE NOT coalesce(is_provisional, false) AND (sales_order IS NULL OR sales_order = '')
  UNION ALL SELECT name, NULL, 'unknown_sales_order' FROM d
    WHERE sales_order IS NOT NULL AND sales_order <> '' AND sales_order NOT IN (SELECT name FROM sales_order)
  UNION ALL SELECT name, l.idx, 'quantity_not_positive' FROM l WHERE l.quantity IS NULL OR l.quantity <= 0
  UNION ALL SELECT name, l.idx, 'unknown_item' FROM l
    WHERE l.item IS NULL OR l.item NOT IN (SELECT sku FROM stock_item WHERE sku IS NOT NULL AND sku <> ''))
SELECT 'delivery_note' AS table_name, name, idx, rule, 'error' AS severity FROM v
