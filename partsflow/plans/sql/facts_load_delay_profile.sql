-- Per category: facts, facts loaded over an hour late, largest delay, late share.
WITH f AS (
  SELECT DISTINCT hecho_id, lower(trim(categoria, ' ')) AS categoria,
         translate(descripcion, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS descripcion,
         valor, fecha_hecho, fecha_carga, orden_id, cliente_id
  FROM hechos
), d AS (SELECT categoria, CAST(floor(epoch_us(fecha_carga - fecha_hecho) / 1000000) AS BIGINT) AS delay FROM f)
SELECT categoria, count(*) AS facts, count(*) FILTER (WHERE delay > 3600) AS late_facts, max(delay) AS max_delay_s,
       CAST(count(*) FILTER (WHERE delay > 3600) AS DOUBLE) / count(*) AS late_share
FROM d GROUP BY categoria
