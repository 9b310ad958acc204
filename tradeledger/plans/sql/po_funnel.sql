-- Purchase-order count per status in schema order, relative to the largest.
WITH p AS (SELECT coalesce(status, 'Draft') AS status FROM (SELECT DISTINCT ON (name) * FROM purchase_order)
           WHERE docstatus <> 2),
s AS (SELECT * FROM (VALUES (1, 'Draft'), (2, 'Ordered'), (3, 'Confirmed'), (4, 'Shipped'), (5, 'Received')) v(position, status)),
c AS (SELECT s.position, s.status, (SELECT count(*) FROM p WHERE p.status = s.status) AS count FROM s)
SELECT CAST(position AS INTEGER) AS position, status, count, max(count) OVER () AS max,
       CAST(CASE WHEN max(count) OVER () = 0 THEN 0
                 ELSE round(CAST(count AS DECIMAL(38,6)) * 100 / max(count) OVER (), 0) END AS INTEGER) AS pct
FROM c
