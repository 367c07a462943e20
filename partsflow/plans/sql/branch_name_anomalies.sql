-- Branches whose curated name lacks a code of three or more letters before a hyphen.
WITH c AS (SELECT sucursal_id, translate(sucursal, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS sucursal FROM detalle_sucursal)
SELECT sucursal_id, sucursal, split_part(sucursal, '-', 1) AS estado FROM c
WHERE sucursal IS NULL OR NOT regexp_matches(sucursal, '^[A-Za-z]{3,}-')
