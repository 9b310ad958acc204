-- Opening stock of known items plus every movement, with no rejection.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM delivery_event),
n AS (SELECT DISTINCT ON (name) * FROM delivery_note),
k AS (SELECT e.*, n.is_lending, n.lines FROM e JOIN n ON e.note = n.name),
fs AS (SELECT note, min((event_ts, event_id)) AS s FROM k WHERE action = 'submit' GROUP BY note),
fc AS (SELECT k.note, min((event_ts, event_id)) AS c FROM k JOIN fs ON k.note = fs.note
       WHERE action = 'cancel' AND (event_ts, event_id) > fs.s GROUP BY k.note),
counted AS (SELECT k.* FROM k JOIN fs ON k.note = fs.note WHERE action = 'submit' AND (event_ts, event_id) = fs.s
            UNION ALL
            SELECT k.* FROM k JOIN fc ON k.note = fc.note WHERE action = 'cancel' AND (event_ts, event_id) = fc.c),
m AS (SELECT event_id, event_ts, note, action, is_lending, unnest(lines) AS l FROM counted),
movements AS (SELECT event_id, event_ts, note, l.idx, l.item, action,
       CAST(CASE WHEN action = 'submit' THEN -l.quantity ELSE l.quantity END AS DECIMAL(38,6)) AS physical_delta,
       CAST(CASE WHEN coalesce(is_lending, false) THEN 0
                 WHEN action = 'submit' THEN -l.quantity ELSE l.quantity END AS DECIMAL(38,6)) AS declared_delta
FROM m WHERE l.quantity IS NOT NULL),
mv AS (SELECT * FROM movements WHERE physical_delta <> 0 OR declared_delta <> 0),
si AS (SELECT DISTINCT * FROM stock_item),
known AS (SELECT * FROM si WHERE sku IN (
  SELECT sku FROM si WHERE sku IS NOT NULL AND sku <> '' GROUP BY sku HAVING count(*) = 1)),
s AS (SELECT item, sum(physical_delta) AS dp, sum(declared_delta) AS dd FROM mv GROUP BY item)
SELECT k.sku, CAST(coalesce(k.stock_physical, 0) + coalesce(s.dp, 0) AS DECIMAL(38,6)) AS stock_physical,
       CAST(coalesce(k.stock_declared, 0) + coalesce(s.dd, 0) AS DECIMAL(38,6)) AS stock_declared,
       CASE WHEN s.item IS NOT NULL THEN TIMESTAMP '2025-12-31 23:59:59' ELSE k.modified END AS modified
FROM known k LEFT JOIN s ON s.item = k.sku
