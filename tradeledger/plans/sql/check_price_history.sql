-- Price-history entries with a negative price or a negative exchange rate.
WITH e AS (SELECT DISTINCT sku, unnest(price_history) AS e FROM stock_item WHERE sku IS NOT NULL AND sku <> '')
SELECT DISTINCT sku, e.idx, 'negative_price' AS rule, 'error' AS severity FROM e WHERE e.thb_unit_price < 0
UNION
SELECT DISTINCT sku, e.idx, 'negative_rate', 'error' FROM e WHERE e.exchange_rate < 0
