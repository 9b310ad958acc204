-- Rows read, distinct rows and distinct keys of every document table.
SELECT 'party' AS table_name, (SELECT count(*) FROM party) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM party)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT party_type, name FROM party WHERE party_type IS NOT NULL AND name IS NOT NULL)) AS keys
UNION ALL SELECT 'stock_item', (SELECT count(*) FROM stock_item), (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_item)),
       (SELECT count(DISTINCT sku) FROM stock_item)
UNION ALL SELECT 'quotation', (SELECT count(*) FROM quotation), (SELECT count(*) FROM (SELECT DISTINCT * FROM quotation)),
       (SELECT count(DISTINCT name) FROM quotation)
UNION ALL SELECT 'sales_order', (SELECT count(*) FROM sales_order), (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_order)),
       (SELECT count(DISTINCT name) FROM sales_order)
UNION ALL SELECT 'purchase_order', (SELECT count(*) FROM purchase_order),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_order)), (SELECT count(DISTINCT name) FROM purchase_order)
UNION ALL SELECT 'delivery_note', (SELECT count(*) FROM delivery_note),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM delivery_note)), (SELECT count(DISTINCT name) FROM delivery_note)
UNION ALL SELECT 'delivery_event', (SELECT count(*) FROM delivery_event),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM delivery_event)), (SELECT count(DISTINCT event_id) FROM delivery_event)
UNION ALL SELECT 'invoice', (SELECT count(*) FROM invoice), (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice)),
       (SELECT count(DISTINCT name) FROM invoice)
UNION ALL SELECT 'shipment', (SELECT count(*) FROM shipment), (SELECT count(*) FROM (SELECT DISTINCT * FROM shipment)),
       (SELECT count(DISTINCT name) FROM shipment)
UNION ALL SELECT 'customs_gap', (SELECT count(*) FROM customs_gap), (SELECT count(*) FROM (SELECT DISTINCT * FROM customs_gap)),
       (SELECT count(DISTINCT name) FROM customs_gap)
UNION ALL SELECT 'customs_declaration', (SELECT count(*) FROM customs_declaration),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM customs_declaration)), (SELECT count(DISTINCT name) FROM customs_declaration)
UNION ALL SELECT 'cost_adjustment', (SELECT count(*) FROM cost_adjustment),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM cost_adjustment)), (SELECT count(DISTINCT adjustment_id) FROM cost_adjustment)
