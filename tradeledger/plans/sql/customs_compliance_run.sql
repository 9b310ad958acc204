-- Ageing of the gaps still unresolved after preparation and first-in first-out reconciliation.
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
          WHERE least(gs.g_end, ds.d_end) - greatest(gs.g_end - gs.open_qty, ds.d_end - ds.quantity) > 0),
got AS (SELECT gap, sum(q) AS q FROM alloc GROUP BY gap),
upd AS (SELECT og.name, coalesce(og.resolved_qty, 0) + coalesce(got.q, 0) AS rq, og.gap_qty
        FROM og LEFT JOIN got ON got.gap = og.name),
prep AS (SELECT g.name, g.product, g.gap_qty, coalesce(g.deadline, DATE '2025-12-31' + 30) AS deadline,
                coalesce(u.rq, coalesce(g.resolved_qty, 0)) AS resolved_qty,
                CASE WHEN u.name IS NULL THEN coalesce(g.status, 'Pending')
                     WHEN u.rq >= u.gap_qty THEN 'Resolved' WHEN u.rq > 0 THEN 'Partial' ELSE 'Pending' END AS status
         FROM g LEFT JOIN upd u ON u.name = g.name)
SELECT name, product, CAST(coalesce(gap_qty, 0) - resolved_qty AS DECIMAL(38,6)) AS open_qty, deadline,
       CAST(deadline - DATE '2025-12-31' AS INTEGER) AS days_left,
       CASE WHEN deadline - DATE '2025-12-31' < 0 THEN 'expired'
            WHEN deadline - DATE '2025-12-31' <= 6 THEN '0-6'
            WHEN deadline - DATE '2025-12-31' <= 30 THEN '7-30' ELSE 'over 30' END AS bucket
FROM prep WHERE status <> 'Resolved'
