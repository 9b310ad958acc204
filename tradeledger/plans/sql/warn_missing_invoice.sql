-- Shipped or received purchase orders without an invoice.
SELECT name, status, 'missing_invoice' AS rule, 'warning' AS severity
FROM (SELECT DISTINCT ON (name) * FROM purchase_order)
WHERE status IN ('Shipped', 'Received') AND (invoice_id IS NULL OR invoice_id = '')
