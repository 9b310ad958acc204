WITH known AS (
  SELECT any_value(s) AS s FROM (SELECT DISTINCT s FROM stock_item s) WHERE s.sku <> '' GROUP BY s.sku HAVING count(*) = 1
), entries AS (SELECT s.sku AS sku, s.source_currency AS currency, unnest(s.price_history) AS h FROM known),
paid AS (SELECT DISTINCT ON (name) * FROM invoice WHERE type = 'AP' AND docstatus <> 2 AND total_amount > 0
         AND actual_exchange_rate > 0 AND payment_date IS NOT NULL),
rates AS (
  SELECT currency, date_trunc('month', payment_date) AS month,
    CAST(round(sum(total_amount::DOUBLE * actual_exchange_rate::DOUBLE) / sum(total_amount::DOUBLE), 6) AS DECIMAL(18,6)) AS rate
  FROM paid GROUP BY ALL
), judged AS (
  SELECT e.sku, h.idx AS idx, h.cost_type AS cost_type, h.exchange_rate AS old, rate, h.foreign_amount AS amount,
    CASE WHEN rate IS NULL THEN 'no_rate'
      WHEN h.foreign_amount IS NULL OR h.exchange_rate IS NULL OR h.exchange_rate <= 0
        OR abs(h.exchange_rate - rate) > rate * 0.05 THEN 'review' ELSE 'revalued' END AS outcome
  FROM entries e LEFT JOIN rates r ON r.currency = e.currency AND r.month = date_trunc('month', h.date)
  WHERE h.is_temporary_rate)
SELECT sku, idx, cost_type, old AS temporary_rate, rate AS final_rate, outcome,
  CASE WHEN outcome = 'revalued' THEN CAST(round(amount * (rate - old)::DECIMAL(18,6), 6) AS DECIMAL(38,6)) END AS cost_change
FROM judged
