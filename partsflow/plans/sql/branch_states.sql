-- detalle_sucursal_estado: curated branches with the text before the first hyphen.
WITH c AS (SELECT translate(sucursal_id, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS sucursal_id, translate(sucursal, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS sucursal, translate(direccion, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS direccion, translate(telefono, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS telefono FROM detalle_sucursal)
SELECT sucursal_id, sucursal, direccion, telefono, split_part(sucursal, '-', 1) AS estado FROM c
