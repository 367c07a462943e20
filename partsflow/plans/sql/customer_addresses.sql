-- detalle_cliente_direccion: curated customers with the address split by position.
WITH c AS (
  SELECT translate(cliente_id, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS cliente_id, translate(cliente, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS cliente, translate(email, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS email, translate(telefono, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS telefono, translate(metodo_pago, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS metodo_pago, translate(numero_tarjeta, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS numero_tarjeta, translate(direccion, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS direccion
  FROM detalle_cliente
), p AS (SELECT *, string_split(direccion, ',') AS pieces FROM c),
t AS (SELECT *, string_split(trim(pieces[-1], ' '), ' ') AS tok FROM p)
SELECT cliente_id, cliente, email, telefono, metodo_pago, numero_tarjeta,
       tok[-1] AS codigo_postal,
       coalesce(array_to_string(tok[1:len(tok) - 1], ' '), '') AS estado,
       coalesce(array_to_string(pieces[1:len(pieces) - 1], ' '), '') AS direccion
FROM t
