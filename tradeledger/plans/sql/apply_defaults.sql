-- Number of values each declared default fills, per table and column.
WITH q AS (SELECT DISTINCT ON (name) * FROM quotation), so AS (SELECT DISTINCT ON (name) * FROM sales_order),
po AS (SELECT DISTINCT ON (name) * FROM purchase_order), dn AS (SELECT DISTINCT ON (name) * FROM delivery_note),
inv AS (SELECT DISTINCT ON (name) * FROM invoice), g AS (SELECT DISTINCT ON (name) * FROM customs_gap),
si AS (SELECT DISTINCT * FROM stock_item)
SELECT 'quotation' AS table_name, 'status' AS column_name, (SELECT count(*) FROM q WHERE status IS NULL) AS filled
UNION ALL SELECT 'sales_order', 'status', (SELECT count(*) FROM so WHERE status IS NULL)
UNION ALL SELECT 'purchase_order', 'status', (SELECT count(*) FROM po WHERE status IS NULL)
UNION ALL SELECT 'purchase_order', 'is_supplementary', (SELECT count(*) FROM po WHERE is_supplementary IS NULL)
UNION ALL SELECT 'purchase_order', 'received_qty',
  (SELECT count(*) FROM (SELECT unnest(lines) AS l FROM po) WHERE l.received_qty IS NULL)
UNION ALL SELECT 'delivery_note', 'status', (SELECT count(*) FROM dn WHERE status IS NULL)
UNION ALL SELECT 'delivery_note', 'is_provisional', (SELECT count(*) FROM dn WHERE is_provisional IS NULL)
UNION ALL SELECT 'delivery_note', 'is_lending', (SELECT count(*) FROM dn WHERE is_lending IS NULL)
UNION ALL SELECT 'invoice', 'status', (SELECT count(*) FROM inv WHERE status IS NULL)
UNION ALL SELECT 'invoice', 'is_provisional', (SELECT count(*) FROM inv WHERE is_provisional IS NULL)
UNION ALL SELECT 'customs_gap', 'status', (SELECT count(*) FROM g WHERE status IS NULL)
UNION ALL SELECT 'customs_gap', 'resolved_qty', (SELECT count(*) FROM g WHERE resolved_qty IS NULL)
UNION ALL SELECT 'stock_item', 'stock_physical', (SELECT count(*) FROM si WHERE stock_physical IS NULL)
UNION ALL SELECT 'stock_item', 'stock_declared', (SELECT count(*) FROM si WHERE stock_declared IS NULL)
