-- Daily facts and value sums per category.
WITH f AS (
  SELECT DISTINCT hecho_id, lower(trim(categoria, ' ')) AS categoria,
         translate(descripcion, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS descripcion,
         valor, fecha_hecho, fecha_carga, orden_id, cliente_id
  FROM hechos
)
SELECT categoria, CAST(fecha_hecho AS DATE) AS day, count(*) AS facts, sum(valor) AS valor_sum
FROM f GROUP BY 1, 2
