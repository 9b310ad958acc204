-- Links that name no party exactly, and the party that differs only by case or trailing blanks.
WITH link AS (
  SELECT DISTINCT 'quotation' AS table_name, name, 'Customer' AS party_type, customer AS stored_party FROM quotation UNION ALL
  SELECT DISTINCT 'sales_order', name, 'Customer', customer FROM sales_order UNION ALL
  SELECT DISTINCT 'delivery_note', name, 'Customer', customer FROM delivery_note UNION ALL
  SELECT DISTINCT 'purchase_order', name, 'Supplier', supplier FROM purchase_order UNION ALL
  SELECT DISTINCT 'invoice', name, CASE type WHEN 'AR' THEN 'Customer' ELSE 'Supplier' END, entity FROM invoice
  WHERE type IN ('AR', 'AP')),
p AS (SELECT DISTINCT party_type, name AS party FROM party),
found AS (SELECT l.table_name, l.name, l.stored_party, count(p.party) AS n, min(p.party) AS party
          FROM link l LEFT JOIN p ON p.party_type = l.party_type AND rtrim(lower(p.party), ' ') = rtrim(lower(l.stored_party), ' ')
          WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.party_type = l.party_type AND q.party = l.stored_party)
          GROUP BY ALL)
SELECT table_name, name, stored_party, CASE n WHEN 0 THEN 'unknown' WHEN 1 THEN 'repaired' ELSE 'ambiguous' END AS outcome,
       CASE n WHEN 1 THEN party END AS repaired_party
FROM found
