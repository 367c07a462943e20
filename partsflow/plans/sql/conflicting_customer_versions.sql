-- Customer ids delivered in two or more differing versions.
SELECT cliente_id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS versions
FROM (SELECT cliente_id, cliente, email, telefono, metodo_pago, numero_tarjeta, direccion, count(*) AS copies
      FROM detalle_cliente GROUP BY ALL) v
GROUP BY cliente_id HAVING count(*) >= 2
