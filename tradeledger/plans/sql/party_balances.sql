WITH owed AS (
  SELECT DISTINCT ON (name) CASE type WHEN 'AR' THEN 'Customer' ELSE 'Supplier' END AS party_type, entity AS party,
    invoice_date, CASE WHEN status = 'Paid' THEN greatest(coalesce(payment_date, invoice_date), invoice_date) END AS settled,
    CAST(round(coalesce(total_amount, 0)::DECIMAL(19,6) * (CASE WHEN actual_exchange_rate > 0 THEN actual_exchange_rate
      WHEN currency = 'THB' THEN 1 WHEN currency = 'USD' THEN 35 WHEN currency = 'CNY' THEN 5 END)::DECIMAL(19,6), 6)
      AS DECIMAL(38,6)) AS value
  FROM invoice WHERE type IN ('AR', 'AP') AND docstatus <> 2 AND status IN ('Unpaid', 'Partial', 'Overdue', 'Paid')
), placed AS (SELECT * FROM owed WHERE value IS NOT NULL AND invoice_date IS NOT NULL),
parties AS (SELECT DISTINCT party_type, party FROM placed WHERE invoice_date < DATE '2026-01-01'),
months AS (SELECT CAST(m AS DATE) AS month, CAST(m + INTERVAL 1 MONTH AS DATE) AS next
           FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) r(m)),
sums AS (
  SELECT p.party_type, p.party, m.month,
    sum(value) FILTER (invoice_date < m.month) AS invoiced_before, sum(value) FILTER (settled < m.month) AS paid_before,
    sum(value) FILTER (invoice_date >= m.month AND invoice_date < m.next) AS invoiced,
    sum(value) FILTER (settled >= m.month AND settled < m.next) AS paid
  FROM parties p CROSS JOIN months m JOIN placed i ON i.party_type = p.party_type AND i.party = p.party GROUP BY ALL)
SELECT party_type, party, month, coalesce(invoiced_before, 0) - coalesce(paid_before, 0) AS opening,
  coalesce(invoiced, 0) AS invoiced, coalesce(paid, 0) AS paid,
  coalesce(invoiced_before, 0) - coalesce(paid_before, 0) + coalesce(invoiced, 0) - coalesce(paid, 0) AS closing
FROM sums
