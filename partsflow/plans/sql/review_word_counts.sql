-- Word frequencies in reviews and complaints.
WITH f AS (
  SELECT DISTINCT hecho_id, lower(trim(categoria, ' ')) AS categoria,
         translate(descripcion, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS descripcion,
         valor, fecha_hecho, fecha_carga, orden_id, cliente_id
  FROM hechos
), w AS (
  SELECT hecho_id, unnest(regexp_extract_all(lower(descripcion), '\p{L}+')) AS word
  FROM f WHERE categoria IN ('reseña', 'queja') AND descripcion IS NOT NULL
)
SELECT word, count(*) AS occurrences, count(DISTINCT hecho_id) AS facts FROM w GROUP BY word
