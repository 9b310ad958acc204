-- Declaration-to-gap allocations of first-in first-out reconciliation: the overlap of each
-- gap's and each declaration's interval on the product's cumulative quantity axis.
WITH g AS (SELECT DISTINCT ON (name) * FROM customs_gap),
og AS (SELECT name, product, coalesce(deadline, DATE '2025-12-31' + 30) AS deadline,
              coalesce(gap_qty, 0) - coalesce(resolved_qty, 0) AS open_qty, gap_qty, resolved_qty, resolution_ref
       FROM g WHERE (status IS NULL OR status <> 'Resolved') AND coalesce(gap_qty, 0) - coalesce(resolved_qty, 0) > 0),
gs AS (SELECT *, sum(open_qty) OVER (PARTITION BY product ORDER BY deadline, name) AS g_end FROM og),
d AS (SELECT * FROM (SELECT DISTINCT ON (name) * FROM customs_declaration) WHERE quantity > 0),
ds AS (SELECT *, sum(quantity) OVER (PARTITION BY product ORDER BY date, name) AS d_end,
              row_number() OVER (PARTITION BY product ORDER BY date, name) AS d_rank FROM d),
alloc AS (SELECT gs.name AS gap, ds.name AS declaration, gs.product, ds.d_rank,
                 least(gs.g_end, ds.d_end) - greatest(gs.g_end - gs.open_qty, ds.d_end - ds.quantity) AS q
          FROM gs JOIN ds ON gs.product = ds.product
          WHERE least(gs.g_end, ds.d_end) - greatest(gs.g_end - gs.open_qty, ds.d_end - ds.quantity) > 0)
SELECT gap, declaration, product, CAST(q AS DECIMAL(38,6)) AS quantity FROM alloc
