-- Orders with open lines and no shipment five days after they were placed.
WITH c AS (SELECT DISTINCT cambio_id, orden_id, linea, tipo, cambiado FROM ordenes_cambios),
p AS (SELECT orden_id, min(cambiado) AS placed, min(cambiado) + INTERVAL 5 DAY AS deadline FROM c WHERE tipo = 'alta' GROUP BY orden_id),
d AS (
  SELECT * FROM p WHERE deadline <= (SELECT max(fecha_hecho) FROM hechos_lotes)
    AND NOT EXISTS (SELECT 1 FROM hechos_lotes f WHERE f.orden_id = p.orden_id AND lower(trim(f.categoria, ' ')) = 'envío' AND f.fecha_hecho <= p.deadline)
), l AS (
  SELECT d.*, c.tipo FROM c JOIN d ON c.orden_id = d.orden_id AND c.cambiado <= d.deadline
  QUALIFY row_number() OVER (PARTITION BY c.orden_id, c.linea ORDER BY c.cambiado DESC, c.cambio_id DESC) = 1
)
SELECT orden_id, placed, deadline, count(*) AS open_lines FROM l WHERE tipo <> 'baja' GROUP BY ALL
