-- Order lines with the address that their customer had on the order date.
WITH v AS (
  SELECT version_id, cliente_id, actualizado,
         string_split(translate(direccion, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU'), ',') AS pieces
  FROM (SELECT DISTINCT ON (version_id) * FROM cliente_versiones)
), t AS (SELECT *, string_split(trim(pieces[-1], ' '), ' ') AS tok FROM v),
l AS (
  SELECT *, row_number() OVER () AS k,
    CASE WHEN regexp_full_match(fecha_orden, '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}')
         THEN CAST(TRY_STRPTIME(fecha_orden, '%Y-%m-%d') AS DATE) END AS order_date
  FROM ordenes
)
SELECT orden_id, l.cliente_id, sku, cantidad, precio, fecha_orden, version_id, tok[-1] AS codigo_postal,
       CASE WHEN version_id IS NOT NULL THEN coalesce(array_to_string(tok[1:len(tok) - 1], ' '), '') END AS estado,
       CASE WHEN version_id IS NOT NULL THEN coalesce(array_to_string(pieces[1:len(pieces) - 1], ' '), '') END AS direccion
FROM l LEFT JOIN t ON l.cliente_id = t.cliente_id AND CAST(t.actualizado AS DATE) <= l.order_date
QUALIFY row_number() OVER (PARTITION BY k ORDER BY actualizado DESC NULLS LAST, version_id DESC) = 1
