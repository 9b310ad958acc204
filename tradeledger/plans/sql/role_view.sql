-- The item master as a Sales user reads it.
SELECT sku, item_name, customs_name, hs_code, category, sub_category, supplier, source_currency,
       source_price, weight_kg, stock_physical, stock_declared, modified
FROM stock_item
