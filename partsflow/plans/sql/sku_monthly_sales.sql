-- Per (sku, month): lines, units, revenue and mean unit price paid.
WITH lv AS (
  SELECT *,
    TRY_CAST(regexp_extract(trim(cantidad, ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS units,
    CASE WHEN regexp_full_match(trim(precio, ' '), '[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(trim(precio, ' ') AS DECIMAL(12,2)) END AS price,
    CASE WHEN regexp_full_match(fecha_orden, '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}')
         THEN CAST(TRY_STRPTIME(fecha_orden, '%Y-%m-%d') AS DATE) END AS order_date
  FROM ordenes
), l AS (SELECT *, units * price AS amount FROM lv), m AS (
  SELECT sku, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines,
         CAST(sum(units) AS BIGINT) AS units, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue,
         sum(CASE WHEN amount IS NOT NULL THEN units END) AS priced_units
  FROM l WHERE sku IS NOT NULL GROUP BY 1, 2
)
SELECT sku, month, lines, units, revenue,
       CASE WHEN priced_units > 0 THEN CAST(CAST(
         sign(rc) * ((2 * abs(rc) + priced_units) // (2 * priced_units)) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) END AS avg_unit_price
FROM (SELECT *, CAST(round(revenue * 100) AS HUGEINT) AS rc FROM m) m
