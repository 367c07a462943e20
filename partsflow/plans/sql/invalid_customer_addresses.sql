-- Customer rows whose split address has a malformed postal code or no state.
WITH t AS (
  SELECT cliente_id, direccion AS direccion_original,
         string_split(translate(direccion, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU'), ',') AS pieces
  FROM detalle_cliente
), s AS (
  SELECT cliente_id, direccion_original, string_split(trim(pieces[-1], ' '), ' ') AS tok FROM t
), p AS (
  SELECT cliente_id, direccion_original, tok[-1] AS codigo_postal,
         coalesce(array_to_string(tok[1:len(tok) - 1], ' '), '') AS estado FROM s
)
SELECT cliente_id, direccion_original, codigo_postal, estado FROM p
WHERE codigo_postal IS NULL OR NOT regexp_full_match(codigo_postal, '[0-9]{5}(-[0-9]{4})?') OR estado = ''
