-- Per branch: reviews of its orders, mean rating, low ratings.
WITH f AS (
  SELECT DISTINCT hecho_id, lower(trim(categoria, ' ')) AS categoria,
         translate(descripcion, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS descripcion,
         valor, fecha_hecho, fecha_carga, orden_id, cliente_id
  FROM hechos
), ob AS (SELECT DISTINCT orden_id, sucursal_id FROM ordenes WHERE orden_id IS NOT NULL)
SELECT ob.sucursal_id, count(*) AS reviews, avg(f.valor) AS avg_rating, count(*) FILTER (WHERE f.valor <= 2) AS low_reviews
FROM f JOIN ob ON f.orden_id = ob.orden_id
WHERE f.categoria = 'reseña' AND f.valor IS NOT NULL
GROUP BY ob.sucursal_id
