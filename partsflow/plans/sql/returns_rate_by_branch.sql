-- Per branch: distinct orders, orders with a return fact, return rate.
WITH f AS (
  SELECT DISTINCT hecho_id, lower(trim(categoria, ' ')) AS categoria,
         translate(descripcion, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS descripcion,
         valor, fecha_hecho, fecha_carga, orden_id, cliente_id
  FROM hechos
), ob AS (SELECT DISTINCT orden_id, sucursal_id FROM ordenes WHERE orden_id IS NOT NULL),
r AS (SELECT DISTINCT orden_id FROM f WHERE categoria = 'devolución' AND orden_id IS NOT NULL)
SELECT ob.sucursal_id, count(*) AS orders, count(r.orden_id) AS returned,
       CAST(count(r.orden_id) AS DOUBLE) / count(*) AS return_rate
FROM ob LEFT JOIN r ON ob.orden_id = r.orden_id GROUP BY ob.sucursal_id
