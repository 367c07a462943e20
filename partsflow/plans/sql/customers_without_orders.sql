-- Customer ids of the export that no order line names, with distinct versions.
SELECT cliente_id, count(*) AS versions
FROM (SELECT DISTINCT * FROM detalle_cliente) d
WHERE cliente_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ordenes o WHERE o.cliente_id = d.cliente_id)
GROUP BY cliente_id
