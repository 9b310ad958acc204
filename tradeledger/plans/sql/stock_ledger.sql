-- Balances after every movement on a known item, flagged where a track is below 0.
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
b AS (SELECT k.sku, mv.*, 
             coalesce(k.stock_physical, 0) + sum(physical_delta) OVER w AS p,
             coalesce(k.stock_declared, 0) + sum(declared_delta) OVER w AS d
      FROM mv JOIN known k ON mv.item = k.sku
      WINDOW w AS (PARTITION BY k.sku ORDER BY event_ts, event_id, idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
f AS (SELECT *, CASE WHEN action = 'submit' THEN 'deducted' ELSE 'restored' END AS act FROM b)
SELECT sku, event_id, idx, note, act AS action, physical_delta, declared_delta,
       CAST(p AS DECIMAL(38,6)) AS stock_physical, CAST(d AS DECIMAL(38,6)) AS stock_declared,
       p < 0 OR d < 0 AS negative,
       'Stock ' || act || ' via DN ' || note || ': physical='
         || CASE WHEN physical_delta >= 0 THEN '+' ELSE '' END
         || regexp_replace(CAST(physical_delta AS VARCHAR), '\.?0+$', '')
         || ', declared=' || CASE WHEN declared_delta >= 0 THEN '+' ELSE '' END
         || regexp_replace(CAST(declared_delta AS VARCHAR), '\.?0+$', '') AS message
FROM f
