-- One row per distinct order line with its number of copies.
SELECT orden_id, sucursal_id, cliente_id, sku, cantidad, precio, fecha_orden, fecha_envio, fecha_entrega,
       count(*) AS copies
FROM ordenes GROUP BY ALL
