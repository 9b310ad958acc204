-- Cash needed within 30 days: open payables falling due plus duty on gaps due.
WITH i AS (SELECT DISTINCT ON (name) * FROM invoice),
ap AS (SELECT CAST(coalesce(total_amount, 0) AS DECIMAL(38,6)) * CASE WHEN actual_exchange_rate > 0 THEN actual_exchange_rate
         WHEN currency = 'THB' THEN 1 WHEN currency = 'USD' THEN 35 WHEN currency = 'CNY' THEN 5 END AS thb
       FROM i WHERE type = 'AP' AND status IN ('Unpaid', 'Partial', 'Overdue')
         AND invoice_date + 30 BETWEEN DATE '2025-12-31' AND DATE '2025-12-31' + 30),
si AS (SELECT DISTINCT * FROM stock_item),
known AS (SELECT * FROM si WHERE sku IN (
  SELECT sku FROM si WHERE sku IS NOT NULL AND sku <> '' GROUP BY sku HAVING count(*) = 1)),
g AS (SELECT DISTINCT ON (name) * FROM customs_gap),
duty AS (SELECT CAST(coalesce(g.gap_qty, 0) - coalesce(g.resolved_qty, 0) AS DECIMAL(38,6)) * coalesce(k.cost_declared, 0) * 0.10 AS d
         FROM g LEFT JOIN known k ON g.product = k.sku
         WHERE (g.status IS NULL OR g.status <> 'Resolved')
           AND g.deadline BETWEEN DATE '2025-12-31' AND DATE '2025-12-31' + 30),
s AS (SELECT CAST(coalesce((SELECT sum(thb) FROM ap), 0) AS DECIMAL(38,6)) AS ap_due,
             CAST(coalesce((SELECT sum(d) FROM duty), 0) AS DECIMAL(38,6)) AS duty_est)
SELECT ap_due, duty_est, CAST(ap_due + duty_est AS DECIMAL(38,6)) AS net_requirement FROM s
