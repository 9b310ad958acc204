-- New sales orders for accepted quotations that no sales order links to yet.
WITH q AS (SELECT DISTINCT ON (name) * FROM quotation),
fresh AS (SELECT * FROM q WHERE status = 'Accepted'
          AND name NOT IN (SELECT quote FROM sales_order WHERE quote IS NOT NULL AND quote <> '')),
last AS (SELECT coalesce(max(CAST(regexp_extract(name, '^SO-2025-([0-9]+)$', 1) AS DECIMAL(38,0))), 0) AS n
         FROM sales_order WHERE regexp_matches(name, '^SO-2025-([0-9]+)$')),
r AS (SELECT fresh.*, (SELECT n FROM last) + row_number() OVER (ORDER BY modified, name) AS n FROM fresh)
SELECT 'SO-2025-' || lpad(CAST(CAST(n AS BIGINT) AS VARCHAR), CAST(greatest(4, length(CAST(CAST(n AS BIGINT) AS VARCHAR))) AS INTEGER), '0') AS name,
       name AS quote, customer, currency, 'Confirmed' AS status,
       CAST(coalesce((SELECT sum(CAST(coalesce(l.quantity, 0) AS DECIMAL(38,6)) * coalesce(l.unit_price, 0))
                      FROM (SELECT unnest(r.lines) AS l)), 0) AS DECIMAL(38,6)) AS total_amount,
       CAST(coalesce(len(lines), 0) AS INTEGER) AS line_count
FROM r
