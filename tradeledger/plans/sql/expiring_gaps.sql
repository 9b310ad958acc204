-- The five unresolved gaps nearest to or past their deadline.
WITH g AS (SELECT DISTINCT ON (name) * FROM customs_gap),
near AS (SELECT * FROM g WHERE (status IS NULL OR status <> 'Resolved') AND deadline IS NOT NULL
           AND deadline < DATE '2025-12-31' + 7)
SELECT CAST(row_number() OVER (ORDER BY deadline, name) AS INTEGER) AS rank, name,
       CASE WHEN general_name IS NULL OR general_name = '' THEN name ELSE general_name END AS display_name,
       deadline, CAST(coalesce(gap_qty, 0) - coalesce(resolved_qty, 0) AS DECIMAL(38,6)) AS open_qty,
       CAST(deadline - DATE '2025-12-31' AS INTEGER) AS days_left,
       CASE WHEN deadline - DATE '2025-12-31' < 0 THEN 'Expired'
            ELSE CAST(deadline - DATE '2025-12-31' AS VARCHAR) || 'd left' END AS label
FROM near ORDER BY deadline, name LIMIT 5
