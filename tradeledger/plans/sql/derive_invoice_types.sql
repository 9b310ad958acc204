-- Entity and related order types derived from the invoice type.
SELECT name, type,
       CASE type WHEN 'AP' THEN 'Supplier' WHEN 'AR' THEN 'Customer' ELSE entity_type END AS entity_type,
       CASE type WHEN 'AP' THEN 'Purchase Order' WHEN 'AR' THEN 'Sales Order'
                 ELSE related_order_type END AS related_order_type
FROM (SELECT DISTINCT ON (name) * FROM invoice)
