-- Supplementary orders blocked by another live supplementary order of the same parent.
WITH p AS (SELECT DISTINCT ON (name) * FROM purchase_order),
c AS (SELECT name, parent_po FROM p WHERE coalesce(is_supplementary, false) AND parent_po IS NOT NULL AND parent_po <> ''),
live AS (SELECT name, parent_po FROM p WHERE coalesce(is_supplementary, false) AND docstatus <> 2)
SELECT c.name, c.parent_po, min(l.name) AS conflicting_po
FROM c JOIN live l ON l.parent_po = c.parent_po AND l.name <> c.name
GROUP BY c.name, c.parent_po
