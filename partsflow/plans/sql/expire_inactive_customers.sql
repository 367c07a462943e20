-- Per table, what removing customers without activity since 2020 deletes, clears and leaves.
WITH active AS (
  SELECT cliente_id FROM ordenes
  WHERE regexp_full_match(fecha_orden, '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}')
    AND CAST(TRY_STRPTIME(fecha_orden, '%Y-%m-%d') AS DATE) >= DATE '2020-01-01'
  UNION SELECT cliente_id FROM ordenes_cambios WHERE cambiado >= TIMESTAMP '2020-01-01'
  UNION SELECT cliente_id FROM hechos WHERE fecha_hecho >= TIMESTAMP '2020-01-01'
  UNION SELECT cliente_id FROM hechos_lotes WHERE fecha_hecho >= TIMESTAMP '2020-01-01'
  UNION SELECT cliente_id FROM cliente_versiones WHERE actualizado >= TIMESTAMP '2020-01-01'
), rows_of AS (
  SELECT 'detalle_cliente' AS table_name, true AS deletes, cliente_id FROM detalle_cliente
  UNION ALL SELECT 'cliente_versiones', true, cliente_id FROM cliente_versiones
  UNION ALL SELECT 'ordenes', false, cliente_id FROM ordenes
  UNION ALL SELECT 'ordenes_cambios', false, cliente_id FROM ordenes_cambios
  UNION ALL SELECT 'hechos', false, cliente_id FROM hechos
  UNION ALL SELECT 'hechos_lotes', false, cliente_id FROM hechos_lotes
), marked AS (
  SELECT r.*, r.cliente_id IS NOT NULL AND a.cliente_id IS NULL AS expired
  FROM rows_of r LEFT JOIN active a ON r.cliente_id = a.cliente_id
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (expired AND deletes) AS rows_deleted,
       count(*) FILTER (expired AND NOT deletes) AS rows_cleared,
       count(DISTINCT cliente_id) FILTER (NOT expired) AS customers_left
FROM marked GROUP BY table_name
