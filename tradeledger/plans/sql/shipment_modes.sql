-- Shipments on their way per transport mode with delay counts.
SELECT mode, count(*) AS total, count(*) FILTER (WHERE coalesce(is_delayed, false)) AS delay_count,
       count(*) FILTER (WHERE coalesce(is_delayed, false)) > 0 AS flagged
FROM (SELECT DISTINCT ON (name) * FROM shipment)
WHERE status IN ('In Transit', 'Arrived at Port')
GROUP BY mode
