-- ordenes_resumen: per (orden_id, fecha_orden) of curated order lines, the count of
-- non-NULL sku and the sum of precio read as a 32-bit float.
WITH lines AS (
  SELECT translate(orden_id, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS orden_id,
         translate(sku, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS sku,
         translate(precio, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS precio,
         translate(fecha_orden, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS fecha_orden
  FROM ordenes
)
SELECT orden_id,
       CAST(count(sku) AS INTEGER) AS numero_productos,
       sum(CAST(TRY_CAST(precio AS FLOAT) AS DOUBLE)) AS total_venta,
       fecha_orden
FROM lines
GROUP BY orden_id, fecha_orden
