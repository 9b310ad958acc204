WITH used AS (
    SELECT party_type, name, true AS in_party FROM party
    UNION ALL SELECT 'Customer', customer, false FROM quotation
    UNION ALL SELECT 'Customer', customer, false FROM sales_order
    UNION ALL SELECT 'Customer', customer, false FROM delivery_note
    UNION ALL SELECT 'Supplier', supplier, false FROM purchase_order
    UNION ALL SELECT 'Supplier', supplier, false FROM stock_item
    UNION ALL SELECT 'Customer', entity, false FROM invoice WHERE type = 'AR'
    UNION ALL SELECT 'Supplier', entity, false FROM invoice WHERE type = 'AP'
), spelled AS (
    SELECT party_type, name, rtrim(lower(name), ' ') AS match_key, bool_or(in_party) AS in_party
    FROM used WHERE name IS NOT NULL AND party_type IN ('Customer', 'Supplier')
    GROUP BY party_type, name
)
SELECT party_type, name, match_key, in_party FROM spelled
QUALIFY count(*) OVER (PARTITION BY party_type, match_key) > 1
