-- One flat row per nested line of the four line-carrying tables.
SELECT 'quotation' AS doctype, name AS parent, l.idx, l.item,
       CAST(l.quantity AS DECIMAL(38,6)) AS quantity, CAST(l.unit_price AS DECIMAL(38,6)) AS unit_price,
       CAST(l.amount AS DECIMAL(38,6)) AS amount, CAST(NULL AS DECIMAL(38,6)) AS received_qty
FROM (SELECT name, unnest(lines) AS l FROM (SELECT DISTINCT ON (name) * FROM quotation))
UNION ALL
SELECT 'sales_order', name, l.idx, l.item, l.quantity, l.unit_price, l.amount, NULL
FROM (SELECT name, unnest(lines) AS l FROM (SELECT DISTINCT ON (name) * FROM sales_order))
UNION ALL
SELECT 'purchase_order', name, l.idx, l.item, l.quantity, l.unit_price, l.amount, l.received_qty
FROM (SELECT name, unnest(lines) AS l FROM (SELECT DISTINCT ON (name) * FROM purchase_order))
UNION ALL
SELECT 'delivery_note', name, l.idx, l.item, l.quantity, NULL, NULL, NULL
FROM (SELECT name, unnest(lines) AS l FROM (SELECT DISTINCT ON (name) * FROM delivery_note))
