-- Every document with the original it was amended from, following amended_from step by step.
WITH RECURSIVE d AS (
  SELECT DISTINCT 'quotation' AS table_name, name, amended_from FROM quotation UNION ALL
  SELECT DISTINCT 'sales_order', name, amended_from FROM sales_order UNION ALL
  SELECT DISTINCT 'purchase_order', name, amended_from FROM purchase_order UNION ALL
  SELECT DISTINCT 'delivery_note', name, amended_from FROM delivery_note UNION ALL
  SELECT DISTINCT 'invoice', name, amended_from FROM invoice),
link AS (SELECT d.table_name, d.name, p.name AS before FROM d JOIN d p ON p.table_name = d.table_name AND p.name = d.amended_from),
walk AS (
  SELECT table_name, name, name AS original, 0 AS version FROM d
  WHERE (table_name, name) NOT IN (SELECT (table_name, name) FROM link)
  UNION ALL
  SELECT l.table_name, l.name, w.original, w.version + 1 FROM walk w
  JOIN link l ON l.table_name = w.table_name AND l.before = w.name)
SELECT d.table_name, d.name, w.original, w.version,
       EXISTS (SELECT 1 FROM link l WHERE l.table_name = d.table_name AND l.before = d.name AND l.name <> d.name) AS superseded
FROM d LEFT JOIN walk w ON w.table_name = d.table_name AND w.name = d.name
