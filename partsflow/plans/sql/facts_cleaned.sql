-- One row per fact id with trimmed, lower-cased category and curated description.
SELECT DISTINCT hecho_id, lower(trim(categoria, ' ')) AS categoria,
       translate(descripcion, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS descripcion,
       valor, fecha_hecho, fecha_carga, orden_id, cliente_id
FROM hechos
