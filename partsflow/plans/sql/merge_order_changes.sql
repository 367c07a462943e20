-- Order lines as their latest change leaves them, without cancelled ones.
SELECT orden_id, linea, cambio_id, sucursal_id, cliente_id, sku, cantidad, precio, fecha_orden, cambiado
FROM (
  SELECT * FROM (SELECT DISTINCT ON (cambio_id) * FROM ordenes_cambios)
  QUALIFY row_number() OVER (PARTITION BY orden_id, linea ORDER BY cambiado DESC, cambio_id DESC) = 1
)
WHERE tipo <> 'baja'
