-- Open payables: overdue count and amount, provisional count, THB outstanding, severity.
WITH i AS (SELECT DISTINCT ON (name) * FROM invoice),
ap AS (SELECT *, CAST(coalesce(total_amount, 0) AS DECIMAL(38,6)) * CASE WHEN actual_exchange_rate > 0 THEN actual_exchange_rate
         WHEN currency = 'THB' THEN 1 WHEN currency = 'USD' THEN 35 WHEN currency = 'CNY' THEN 5 END AS thb
       FROM i WHERE type = 'AP' AND status IN ('Unpaid', 'Partial', 'Overdue')),
s AS (SELECT count(*) FILTER (WHERE status = 'Overdue') AS overdue,
             CAST(coalesce(sum(thb) FILTER (WHERE status = 'Overdue'), 0) AS DECIMAL(38,6)) AS overdue_amount,
             count(*) FILTER (WHERE coalesce(is_provisional, false)) AS provisional,
             CAST(coalesce(sum(thb), 0) AS DECIMAL(38,6)) AS total_outstanding,
             count(*) FILTER (WHERE thb IS NULL) AS unconverted FROM ap)
SELECT *, CASE WHEN overdue > 0 THEN 'critical' WHEN provisional > 0 THEN 'high' ELSE 'medium' END AS severity
FROM s
