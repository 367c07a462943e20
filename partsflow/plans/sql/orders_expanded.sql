-- ordenes_expandida: every curated order line with branch, customer, every tier of its
-- SKU, product detail and category (left joins; each match adds a row).
WITH o AS (
  SELECT translate(orden_id, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS orden_id, translate(sucursal_id, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS sucursal_id, translate(cliente_id, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS cliente_id, translate(sku, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS sku,
         TRY_CAST(regexp_extract(trim(translate(cantidad, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU'), ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS cantidad, TRY_CAST(translate(precio, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS FLOAT) AS precio,
         translate(fecha_orden, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS fecha_orden, translate(fecha_envio, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS fecha_envio, translate(fecha_entrega, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS fecha_entrega
  FROM ordenes
), b AS (
  SELECT translate(sucursal_id, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS sucursal_id, translate(sucursal, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS sucursal, translate(direccion, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS sucursal_direccion,
         split_part(translate(sucursal, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU'), '-', 1) AS sucursal_estado, translate(telefono, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS sucursal_telefono
  FROM detalle_sucursal
), cc AS (
  SELECT translate(cliente_id, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS cliente_id, translate(cliente, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS cliente, translate(email, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS email, translate(telefono, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS cliente_telefono,
         translate(metodo_pago, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS metodo_pago, translate(numero_tarjeta, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS numero_tarjeta, string_split(translate(direccion, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU'), ',') AS pieces
  FROM detalle_cliente
), cu AS (
  SELECT *, string_split(trim(pieces[-1], ' '), ' ') AS tok FROM cc
), cust AS (
  SELECT cliente_id, cliente, email, cliente_telefono, metodo_pago, numero_tarjeta, tok[-1] AS cliente_cp,
         coalesce(array_to_string(tok[1:len(tok) - 1], ' '), '') AS cliente_estado,
         coalesce(array_to_string(pieces[1:len(pieces) - 1], ' '), '') AS cliente_direccion
  FROM cu
), t AS (
  SELECT translate(sku, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS sku, translate(nombre, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS nombre, translate(escala, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS escala,
         TRY_CAST(regexp_extract(trim(string_split(translate(escala, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU'), '-')[1], ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS escala_min,
         TRY_CAST(regexp_extract(trim(string_split(translate(escala, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU'), '-')[2], ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS escala_max,
         TRY_CAST(translate(precio, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS FLOAT) AS precio_escala,
         translate(categoria_id, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS categoria_id, TRY_CAST(regexp_extract(trim(translate(stock, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU'), ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS stock
  FROM productos
), d AS (
  SELECT translate(sku, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS sku, translate(marca, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS marca, translate(modelo, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS modelo, TRY_CAST(regexp_extract(trim(translate(year, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU'), ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS year FROM detalle_productos
), k AS (SELECT translate(categoria_id, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS categoria_id, translate(categoria, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS categoria FROM detalle_categoria)
SELECT o.orden_id, o.sucursal_id, o.cliente_id, o.sku, o.cantidad, o.precio, o.fecha_orden, o.fecha_envio, o.fecha_entrega,
       b.sucursal, b.sucursal_direccion, b.sucursal_estado, b.sucursal_telefono, cust.cliente, cust.cliente_direccion,
       cust.cliente_estado, cust.cliente_cp, cust.email, cust.cliente_telefono, cust.metodo_pago, cust.numero_tarjeta,
       t.nombre, t.escala, t.escala_min, t.escala_max, t.precio_escala, t.categoria_id, t.stock, d.marca, d.modelo,
       d.year, k.categoria
FROM o
LEFT JOIN b ON o.sucursal_id = b.sucursal_id
LEFT JOIN cust ON o.cliente_id = cust.cliente_id
LEFT JOIN t ON o.sku = t.sku
LEFT JOIN d ON o.sku = d.sku
LEFT JOIN k ON t.categoria_id = k.categoria_id
