-- Branches ranked by monthly revenue within their state.
WITH lv AS (
  SELECT *,
    TRY_CAST(regexp_extract(trim(cantidad, ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS units,
    CASE WHEN regexp_full_match(trim(precio, ' '), '[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(trim(precio, ' ') AS DECIMAL(12,2)) END AS price,
    CASE WHEN regexp_full_match(fecha_orden, '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}')
         THEN CAST(TRY_STRPTIME(fecha_orden, '%Y-%m-%d') AS DATE) END AS order_date
  FROM ordenes
), l AS (SELECT *, units * price AS amount FROM lv), b AS (SELECT sucursal_id, upper(trim(split_part(translate(sucursal, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU'), '-', 1), ' ')) AS estado FROM detalle_sucursal), r AS (
  SELECT sucursal_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
         CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
  FROM l WHERE order_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2
)
SELECT b.estado, r.month, r.sucursal_id, r.revenue,
       CAST(row_number() OVER (PARTITION BY b.estado, r.month ORDER BY r.revenue DESC, r.sucursal_id ASC) AS INTEGER) AS rank
FROM r JOIN b ON r.sucursal_id = b.sucursal_id
