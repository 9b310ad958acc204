-- Open invoices of every party, oldest first.
SELECT CAST(row_number() OVER (ORDER BY invoice_date ASC NULLS LAST, name) AS INTEGER) AS rank, name,
       CASE type WHEN 'AP' THEN 'Supplier' WHEN 'AR' THEN 'Customer' ELSE entity_type END AS entity_type,
       entity, total_amount, status, invoice_date, currency
FROM (SELECT DISTINCT ON (name) * FROM invoice)
WHERE status IN ('Unpaid', 'Partial', 'Overdue')
