-- Admin to-do list: counts of waiting tasks above 0.
WITH t AS (
  SELECT 'provisional_invoices' AS task,
         (SELECT count(*) FROM (SELECT DISTINCT ON (name) * FROM invoice)
          WHERE type = 'AP' AND coalesce(is_provisional, false) AND (status IS NULL OR status <> 'Paid')) AS count,
         'high' AS severity
  UNION ALL
  SELECT 'draft_supplementary_pos',
         (SELECT count(*) FROM (SELECT DISTINCT ON (name) * FROM purchase_order)
          WHERE coalesce(is_supplementary, false) AND (status IS NULL OR status = 'Draft')), 'high'
  UNION ALL
  SELECT 'fifo_ready', (SELECT count(*) FROM (
      SELECT DISTINCT product FROM customs_gap
      WHERE (status IS NULL OR status <> 'Resolved') AND coalesce(gap_qty, 0) - coalesce(resolved_qty, 0) > 0
      INTERSECT SELECT DISTINCT product FROM customs_declaration WHERE quantity > 0)), 'medium'
  UNION ALL
  SELECT 'shipments_to_receive', (SELECT count(*) FROM (SELECT DISTINCT ON (name) * FROM shipment)
          WHERE status IN ('In Transit', 'Arrived at Port')), 'medium')
SELECT task, count, severity FROM t WHERE count > 0
