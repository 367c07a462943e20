-- productos_expandida: tiers, detail and categories with orphans from every side.
WITH t AS (
  SELECT translate(sku, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS sku, translate(nombre, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS nombre, translate(escala, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS escala,
         TRY_CAST(regexp_extract(trim(string_split(translate(escala, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU'), '-')[1], ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS escala_min,
         TRY_CAST(regexp_extract(trim(string_split(translate(escala, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU'), '-')[2], ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS escala_max,
         TRY_CAST(translate(precio, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS FLOAT) AS precio_escala,
         translate(categoria_id, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS categoria_id, TRY_CAST(regexp_extract(trim(translate(stock, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU'), ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS stock
  FROM productos
), d AS (
  SELECT translate(sku, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS sku, translate(marca, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS marca, translate(modelo, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS modelo, TRY_CAST(regexp_extract(trim(translate(year, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU'), ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS year FROM detalle_productos
), k AS (SELECT translate(categoria_id, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS categoria_id, translate(categoria, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS categoria FROM detalle_categoria)
SELECT sku, marca, modelo, year, escala, escala_min, escala_max, categoria_id, categoria, stock
FROM (SELECT sku, escala, escala_min, escala_max, categoria_id, stock FROM t) t
FULL OUTER JOIN d USING (sku)
FULL OUTER JOIN k USING (categoria_id)
