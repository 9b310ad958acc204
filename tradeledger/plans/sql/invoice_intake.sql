-- Invoices with derived types, defaults and validity.
WITH i AS (SELECT DISTINCT ON (name) *,
             CASE type WHEN 'AP' THEN 'Supplier' WHEN 'AR' THEN 'Customer' ELSE entity_type END AS et,
             CASE type WHEN 'AP' THEN 'Purchase Order' WHEN 'AR' THEN 'Sales Order' ELSE related_order_type END AS rt
           FROM invoice),
r AS (SELECT *, EXISTS (SELECT 1 FROM party p WHERE p.party_type = i.et AND p.name = i.entity) AS ef,
             CASE WHEN related_order IS NULL OR related_order = '' THEN NULL
                  WHEN rt = 'Purchase Order' THEN EXISTS (SELECT 1 FROM purchase_order o WHERE o.name = i.related_order)
                  WHEN rt = 'Sales Order' THEN EXISTS (SELECT 1 FROM sales_order o WHERE o.name = i.related_order)
                  ELSE false END AS rf
      FROM i)
SELECT name, type, et AS entity_type, entity, rt AS related_order_type, coalesce(status, 'Draft') AS status,
       coalesce(is_provisional, false) AS is_provisional,
       coalesce(type IN ('AP', 'AR') AND coalesce(status, 'Draft') IN ('Draft', 'Unpaid', 'Partial', 'Paid', 'Overdue')
                AND ef AND coalesce(rf, true), false) AS valid
FROM r
