-- Open customs gaps: count, quantity, near expiry, last resolution and severity.
WITH g AS (SELECT DISTINCT ON (name) * FROM customs_gap),
s AS (
  SELECT count(*) FILTER (WHERE status IS NULL OR status <> 'Resolved') AS total,
         CAST(coalesce(sum(coalesce(gap_qty, 0) - coalesce(resolved_qty, 0))
                  FILTER (WHERE status IS NULL OR status <> 'Resolved'), 0) AS DECIMAL(38,6)) AS open_qty,
         count(*) FILTER (WHERE (status IS NULL OR status <> 'Resolved') AND deadline IS NOT NULL
                          AND deadline < DATE '2025-12-31' + 7) AS near_expiry,
         max(modified) FILTER (WHERE status = 'Resolved') AS last_resolved
  FROM g)
SELECT total, open_qty, near_expiry, last_resolved,
       CASE WHEN total = 0 THEN 'ok' WHEN near_expiry > 0 THEN 'critical'
            WHEN total > 10 THEN 'high' ELSE 'medium' END AS severity
FROM s
