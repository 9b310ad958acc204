-- Line count and recomputed total per quotation, sales order and purchase order.
WITH docs AS (
  SELECT 'quotation' AS doctype, name, lines FROM (SELECT DISTINCT ON (name) * FROM quotation)
  UNION ALL
  SELECT 'sales_order', name, lines FROM (SELECT DISTINCT ON (name) * FROM sales_order)
  UNION ALL
  SELECT 'purchase_order', name,
         [{'idx': l.idx, 'item': l.item, 'quantity': l.quantity, 'unit_price': l.unit_price,
           'amount': l.amount} FOR l IN lines] FROM (SELECT DISTINCT ON (name) * FROM purchase_order)
)
SELECT d.doctype, d.name, CAST(coalesce(len(d.lines), 0) AS INTEGER) AS line_count,
       CAST(coalesce((SELECT sum(coalesce(l.quantity, 0) * coalesce(l.unit_price, 0))
                      FROM (SELECT unnest(d.lines) AS l)), 0) AS DECIMAL(38, 6)) AS total_amount
FROM docs d
