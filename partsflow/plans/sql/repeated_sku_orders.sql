-- (orden_id, sku) pairs on two or more lines, with their count of distinct lines.
SELECT orden_id, sku, CAST(sum(copies) AS BIGINT) AS lines, count(*) AS distinct_lines
FROM (SELECT orden_id, sucursal_id, cliente_id, sku, cantidad, precio, fecha_orden, fecha_envio, fecha_entrega,
             count(*) AS copies
      FROM ordenes WHERE sku IS NOT NULL GROUP BY ALL) v
GROUP BY orden_id, sku HAVING sum(copies) >= 2
