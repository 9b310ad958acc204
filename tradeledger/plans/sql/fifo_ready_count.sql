-- Products with both an open gap and a positive declaration.
SELECT count(*) AS ready FROM (
  SELECT DISTINCT product FROM customs_gap
  WHERE (status IS NULL OR status <> 'Resolved') AND coalesce(gap_qty, 0) - coalesce(resolved_qty, 0) > 0
  INTERSECT
  SELECT DISTINCT product FROM customs_declaration WHERE quantity > 0)
