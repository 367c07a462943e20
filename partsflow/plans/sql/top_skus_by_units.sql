-- The twenty SKUs with most units sold.
WITH lv AS (
  SELECT *,
    TRY_CAST(regexp_extract(trim(cantidad, ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS units,
    CASE WHEN regexp_full_match(trim(precio, ' '), '[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(trim(precio, ' ') AS DECIMAL(12,2)) END AS price,
    CASE WHEN regexp_full_match(fecha_orden, '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}')
         THEN CAST(TRY_STRPTIME(fecha_orden, '%Y-%m-%d') AS DATE) END AS order_date
  FROM ordenes
), l AS (SELECT *, units * price AS amount FROM lv), s AS (SELECT sku, CAST(sum(units) AS BIGINT) AS units, count(*) AS lines FROM l
          WHERE sku IS NOT NULL GROUP BY sku HAVING sum(units) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY units DESC, sku ASC) AS INTEGER) AS rank, sku, units, lines
FROM s ORDER BY units DESC, sku ASC LIMIT 20
