-- THB receivable, payable and net per due date in the next 30 days, with a total row.
WITH i AS (SELECT DISTINCT ON (name) * FROM invoice),
o AS (SELECT type, invoice_date + 30 AS due_date,
             CAST(coalesce(total_amount, 0) AS DECIMAL(38,6)) * CASE WHEN actual_exchange_rate > 0 THEN actual_exchange_rate
               WHEN currency = 'THB' THEN 1 WHEN currency = 'USD' THEN 35 WHEN currency = 'CNY' THEN 5 END AS thb
      FROM i WHERE type IN ('AP', 'AR') AND status IN ('Unpaid', 'Partial', 'Overdue')
        AND invoice_date + 30 BETWEEN DATE '2025-12-31' AND DATE '2025-12-31' + 30),
r AS (SELECT CAST(due_date AS DATE) AS due_date,
             CAST(coalesce(sum(thb) FILTER (WHERE type = 'AR'), 0) AS DECIMAL(38,6)) AS receivable,
             CAST(coalesce(sum(thb) FILTER (WHERE type = 'AP'), 0) AS DECIMAL(38,6)) AS payable,
             grouping(due_date) = 1 AS is_total
      FROM o GROUP BY ROLLUP (due_date))
SELECT due_date, receivable, payable, CAST(receivable - payable AS DECIMAL(38,6)) AS net, is_total FROM r
