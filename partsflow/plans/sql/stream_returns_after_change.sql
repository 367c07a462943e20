-- Returns with the changes made to their order in the 30 days before.
SELECT DISTINCT f.hecho_id, c.cambio_id, f.orden_id, c.linea, c.tipo, c.cambiado, f.fecha_hecho, f.valor
FROM hechos_lotes f JOIN ordenes_cambios c ON f.orden_id = c.orden_id AND c.cambiado BETWEEN f.fecha_hecho - INTERVAL 30 DAY AND f.fecha_hecho
WHERE lower(trim(f.categoria, ' ')) = 'devolución' AND c.tipo IN ('cambio', 'baja')
