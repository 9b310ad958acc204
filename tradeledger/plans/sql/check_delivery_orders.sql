-- Delivery notes that need a sales order: not provisional and no sales order.
SELECT name, 'sales_order_required' AS rule, 'error' AS severity
FROM (SELECT DISTINCT ON (name) * FROM delivery_note)
WHERE NOT coalesce(is_provisional, false) AND (sales_order IS NULL OR sales_order = '')
