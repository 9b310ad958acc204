-- Purchase orders against the goods received and the supplier invoices that belong to them, in THB.
WITH rate(currency, r) AS (VALUES ('THB', 1), ('USD', 35), ('CNY', 5)),
o AS (SELECT DISTINCT ON (name) * FROM purchase_order),
i AS (SELECT DISTINCT ON (name) * FROM invoice),
line AS (SELECT name, unnest(lines) AS l FROM o),
worth AS (SELECT name, sum(CAST(coalesce(l.quantity, 0) AS DECIMAL(38,6)) * coalesce(l.unit_price, 0)) AS ordered,
                 sum(CAST(coalesce(l.received_qty, 0) AS DECIMAL(38,6)) * coalesce(l.unit_price, 0)) AS received FROM line GROUP BY name),
bill AS (SELECT i.name, i.related_order, CAST(coalesce(total_amount, 0) AS DECIMAL(38,6))
           * CASE WHEN actual_exchange_rate > 0 THEN actual_exchange_rate ELSE CAST(r AS DECIMAL(18,6)) END AS thb
         FROM i LEFT JOIN rate USING (currency) WHERE type = 'AP' AND docstatus <> 2),
sums AS (SELECT o.name, count(b.name) AS n, CAST(coalesce(sum(b.thb), 0) AS DECIMAL(38,6)) AS invoiced,
                count(*) FILTER (WHERE b.name IS NOT NULL AND b.thb IS NULL) AS unconverted
         FROM o LEFT JOIN bill b ON b.related_order = o.name OR b.name = o.invoice_id GROUP BY o.name),
v AS (SELECT o.name, supplier, CAST(CAST(coalesce(ordered, 0) AS DECIMAL(30,12)) * r AS DECIMAL(38,6)) AS ordered_value,
             CAST(CAST(coalesce(received, 0) AS DECIMAL(30,12)) * r AS DECIMAL(38,6)) AS received_value
      FROM o LEFT JOIN worth USING (name) LEFT JOIN rate USING (currency))
SELECT v.*, n AS invoice_count, invoiced AS invoiced_value, unconverted, invoiced - received_value AS difference
FROM v JOIN sums USING (name)
