-- Lines with a non-positive quantity or a negative unit price.
WITH l AS (
  SELECT 'quotation' AS t, name, unnest(lines) AS l FROM (SELECT DISTINCT ON (name) * FROM quotation)
  UNION ALL SELECT 'sales_order', name, unnest(lines) FROM (SELECT DISTINCT ON (name) * FROM sales_order)
  UNION ALL SELECT 'purchase_order', name,
    unnest([{'idx': x.idx, 'item': x.item, 'quantity': x.quantity, 'unit_price': x.unit_price,
             'amount': x.amount} FOR x IN lines])
    FROM (SELECT DISTINCT ON (name) * FROM purchase_order)
  UNION ALL SELECT 'delivery_note', name,
    unnest([{'idx': x.idx, 'item': x.item, 'quantity': x.quantity, 'unit_price': NULL::DECIMAL(18,6),
             'amount': NULL::DECIMAL(18,6)} FOR x IN lines])
    FROM (SELECT DISTINCT ON (name) * FROM delivery_note)
)
SELECT t AS table_name, name, l.idx, 'quantity_not_positive' AS rule, 'error' AS severity
FROM l WHERE l.quantity IS NULL OR l.quantity <= 0
UNION ALL
SELECT t, name, l.idx, 'negative_price', 'error' FROM l WHERE t <> 'delivery_note' AND l.unit_price < 0
