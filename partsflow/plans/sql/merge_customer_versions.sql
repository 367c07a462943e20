-- The latest version of each customer, by its date and then its number.
SELECT cliente_id, version_id, cliente, email, telefono, metodo_pago, numero_tarjeta, direccion, actualizado
FROM (SELECT DISTINCT ON (version_id) * FROM cliente_versiones)
QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY actualizado DESC, version_id DESC) = 1
