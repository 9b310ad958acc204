-- Invoice party and order resolved against the tables their types name.
WITH i AS (SELECT DISTINCT ON (name) *,
             CASE type WHEN 'AP' THEN 'Supplier' WHEN 'AR' THEN 'Customer' ELSE entity_type END AS et,
             CASE type WHEN 'AP' THEN 'Purchase Order' WHEN 'AR' THEN 'Sales Order' ELSE related_order_type END AS rt
           FROM invoice)
SELECT name, et AS entity_type,
       EXISTS (SELECT 1 FROM party p WHERE p.party_type = i.et AND p.name = i.entity) AS entity_found,
       rt AS related_order_type,
       CASE WHEN related_order IS NULL OR related_order = '' THEN NULL
            WHEN rt = 'Purchase Order' THEN EXISTS (SELECT 1 FROM purchase_order o WHERE o.name = i.related_order)
            WHEN rt = 'Sales Order' THEN EXISTS (SELECT 1 FROM sales_order o WHERE o.name = i.related_order)
            ELSE false END AS related_order_found
FROM i
