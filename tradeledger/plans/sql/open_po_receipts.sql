SELECT name, l.idx AS idx, supplier, status, docstatus, l.item AS item,
       CAST(coalesce(l.quantity, 0) AS DECIMAL(38, 6)) AS ordered_qty,
       CAST(coalesce(l.received_qty, 0) AS DECIMAL(38, 6)) AS received_qty,
       CAST(coalesce(l.quantity, 0) - coalesce(l.received_qty, 0) AS DECIMAL(38, 6)) AS open_qty
FROM (SELECT name, supplier, status, docstatus, unnest(lines) AS l
      FROM (SELECT DISTINCT ON (name) * FROM purchase_order))
