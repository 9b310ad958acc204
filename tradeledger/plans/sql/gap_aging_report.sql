-- Every unresolved gap with open quantity, days left and an age bucket.
WITH g AS (SELECT DISTINCT ON (name) * FROM customs_gap WHERE status IS NULL OR status <> 'Resolved')
SELECT name, product, CAST(coalesce(gap_qty, 0) - coalesce(resolved_qty, 0) AS DECIMAL(38,6)) AS open_qty,
       deadline, CAST(deadline - DATE '2025-12-31' AS INTEGER) AS days_left,
       CASE WHEN deadline IS NULL THEN NULL
            WHEN deadline - DATE '2025-12-31' < 0 THEN 'expired'
            WHEN deadline - DATE '2025-12-31' <= 6 THEN '0-6'
            WHEN deadline - DATE '2025-12-31' <= 30 THEN '7-30' ELSE 'over 30' END AS bucket
FROM g
