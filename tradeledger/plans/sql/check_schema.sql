-- Required fields, status and type domains, e-mail form and required lines.
WITH q AS (SELECT DISTINCT ON (name) * FROM quotation),
so AS (SELECT DISTINCT ON (name) * FROM sales_order),
po AS (SELECT DISTINCT ON (name) * FROM purchase_order),
dn AS (SELECT DISTINCT ON (name) * FROM delivery_note),
inv AS (SELECT DISTINCT ON (name) * FROM invoice),
g AS (SELECT DISTINCT ON (name) * FROM customs_gap),
p AS (SELECT DISTINCT * FROM party),
v(table_name, name, rule, field) AS (
  SELECT 'party', name, 'required', 'name' FROM p WHERE name IS NULL OR name = ''
  UNION ALL SELECT 'party', name, 'email', 'email' FROM p
    WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[^@\s]+@[^@\s]+\.[^@\s]+')
  UNION ALL SELECT 'quotation', name, 'required', 'customer' FROM q WHERE customer IS NULL OR customer = ''
  UNION ALL SELECT 'quotation', name, 'domain', 'status' FROM q
    WHERE status IS NOT NULL AND status NOT IN ('Draft', 'Sent', 'Accepted', 'Rejected', 'Expired')
  UNION ALL SELECT 'quotation', name, 'no_lines', 'lines' FROM q WHERE lines IS NULL OR len(lines) = 0
  UNION ALL SELECT 'sales_order', name, 'required', 'customer' FROM so WHERE customer IS NULL OR customer = ''
  UNION ALL SELECT 'sales_order', name, 'domain', 'status' FROM so
    WHERE status IS NOT NULL AND status NOT IN ('Confirmed', 'Processing', 'Completed', 'Cancelled')
  UNION ALL SELECT 'sales_order', name, 'no_lines', 'lines' FROM so WHERE lines IS NULL OR len(lines) = 0
  UNION ALL SELECT 'purchase_order', name, 'required', 'supplier' FROM po WHERE supplier IS NULL OR supplier = ''
  UNION ALL SELECT 'purchase_order', name, 'required', 'currency' FROM po WHERE currency IS NULL OR currency = ''
  UNION ALL SELECT 'purchase_order', name, 'domain', 'status' FROM po
    WHERE status IS NOT NULL AND status NOT IN ('Draft', 'Ordered', 'Confirmed', 'Shipped', 'Received')
  UNION ALL SELECT 'delivery_note', name, 'required', 'customer' FROM dn WHERE customer IS NULL OR customer = ''
  UNION ALL SELECT 'delivery_note', name, 'domain', 'status' FROM dn
    WHERE status IS NOT NULL AND status NOT IN ('Picked', 'Shipped', 'Delivered')
  UNION ALL SELECT 'delivery_note', name, 'no_lines', 'lines' FROM dn WHERE lines IS NULL OR len(lines) = 0
  UNION ALL SELECT 'invoice', name, 'required', 'type' FROM inv WHERE type IS NULL OR type = ''
  UNION ALL SELECT 'invoice', name, 'required', 'entity' FROM inv WHERE entity IS NULL OR entity = ''
  UNION ALL SELECT 'invoice', name, 'domain', 'status' FROM inv
    WHERE status IS NOT NULL AND status NOT IN ('Draft', 'Unpaid', 'Partial', 'Paid', 'Overdue')
  UNION ALL SELECT 'invoice', name, 'domain', 'type' FROM inv WHERE type IS NOT NULL AND type NOT IN ('AP', 'AR')
  UNION ALL SELECT 'customs_gap', name, 'required', 'product' FROM g WHERE product IS NULL OR product = ''
  UNION ALL SELECT 'customs_gap', name, 'required', 'shipment' FROM g WHERE shipment IS NULL OR shipment = ''
  UNION ALL SELECT 'customs_gap', name, 'required', 'po' FROM g WHERE po IS NULL OR po = ''
  UNION ALL SELECT 'customs_gap', name, 'required', 'general_name' FROM g WHERE general_name IS NULL OR general_name = ''
  UNION ALL SELECT 'customs_gap', name, 'required', 'deadline' FROM g WHERE deadline IS NULL
  UNION ALL SELECT 'customs_gap', name, 'required', 'gap_qty' FROM g WHERE gap_qty IS NULL
  UNION ALL SELECT 'customs_gap', name, 'domain', 'status' FROM g
    WHERE status IS NOT NULL AND status NOT IN ('Pending', 'Partial', 'Resolved'))
SELECT DISTINCT table_name, name, rule, field, 'error' AS severity FROM v
