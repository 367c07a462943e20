-- Sales at every combination of a place level and a time level.
WITH lv AS (
  SELECT *,
    TRY_CAST(regexp_extract(trim(cantidad, ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS units,
    CASE WHEN regexp_full_match(trim(precio, ' '), '[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(trim(precio, ' ') AS DECIMAL(12,2)) END AS price,
    CASE WHEN regexp_full_match(fecha_orden, '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}')
         THEN CAST(TRY_STRPTIME(fecha_orden, '%Y-%m-%d') AS DATE) END AS order_date
  FROM ordenes
), l AS (SELECT *, units * price AS amount FROM lv), b AS (SELECT sucursal_id, upper(trim(split_part(translate(sucursal, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU'), '-', 1), ' ')) AS estado FROM detalle_sucursal), s AS (
  SELECT l.orden_id, l.cliente_id, l.units, l.amount, b.estado, l.sucursal_id, CAST(date_trunc('year', order_date) AS DATE) AS y, CAST(date_trunc('month', order_date) AS DATE) AS m
  FROM l LEFT JOIN b ON l.sucursal_id = b.sucursal_id
), x AS (
  SELECT p AS place_level, t AS time_level, CASE WHEN p <> 'all' THEN estado END AS estado, CASE WHEN p = 'sucursal' THEN sucursal_id END AS sucursal_id,
         CASE t WHEN 'year' THEN y WHEN 'month' THEN m END AS period, orden_id, cliente_id, units, amount
  FROM s, (VALUES ('all'), ('estado'), ('sucursal')) AS places(p), (VALUES ('all'), ('year'), ('month')) AS times(t)
)
SELECT place_level, time_level, estado, sucursal_id, period, count(DISTINCT orden_id) AS orders, count(DISTINCT cliente_id) AS customers, count(*) AS lines,
       CAST(sum(units) AS BIGINT) AS units, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
FROM x GROUP BY ALL
