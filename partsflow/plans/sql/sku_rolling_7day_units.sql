-- Per SKU and selling day: units that day and over that day and the six before.
WITH lv AS (
  SELECT *,
    TRY_CAST(regexp_extract(trim(cantidad, ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS units,
    CASE WHEN regexp_full_match(trim(precio, ' '), '[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(trim(precio, ' ') AS DECIMAL(12,2)) END AS price,
    CASE WHEN regexp_full_match(fecha_orden, '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}')
         THEN CAST(TRY_STRPTIME(fecha_orden, '%Y-%m-%d') AS DATE) END AS order_date
  FROM ordenes
), l AS (SELECT *, units * price AS amount FROM lv), d AS (
  SELECT sku, order_date AS day, CAST(sum(units) AS BIGINT) AS units_day FROM l
  WHERE sku IS NOT NULL AND units IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
)
SELECT sku, day, units_day,
       CAST(sum(units_day) OVER (PARTITION BY sku ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS units_7d
FROM d
