-- Per (make, model year) of the parts sold: lines, units, revenue.
WITH lv AS (
  SELECT *,
    TRY_CAST(regexp_extract(trim(cantidad, ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS units,
    CASE WHEN regexp_full_match(trim(precio, ' '), '[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(trim(precio, ' ') AS DECIMAL(12,2)) END AS price,
    CASE WHEN regexp_full_match(fecha_orden, '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}')
         THEN CAST(TRY_STRPTIME(fecha_orden, '%Y-%m-%d') AS DATE) END AS order_date
  FROM ordenes
), l AS (SELECT *, units * price AS amount FROM lv), d AS (
  SELECT DISTINCT sku, translate(marca, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS marca,
         TRY_CAST(regexp_extract(trim(year, ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS year
  FROM detalle_productos)
SELECT d.marca, d.year, count(*) AS lines, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
FROM l LEFT JOIN d ON l.sku = d.sku GROUP BY d.marca, d.year
