-- Monthly cohorts by first purchase month and active customers in later months.
WITH lv AS (
  SELECT *,
    TRY_CAST(regexp_extract(trim(cantidad, ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS units,
    CASE WHEN regexp_full_match(trim(precio, ' '), '[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(trim(precio, ' ') AS DECIMAL(12,2)) END AS price,
    CASE WHEN regexp_full_match(fecha_orden, '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}')
         THEN CAST(TRY_STRPTIME(fecha_orden, '%Y-%m-%d') AS DATE) END AS order_date
  FROM ordenes
), l AS (SELECT *, units * price AS amount FROM lv), am AS (
  SELECT DISTINCT cliente_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM l
  WHERE cliente_id IS NOT NULL AND order_date IS NOT NULL AND cliente_id <> 'CL-000GENERAL'
), c AS (SELECT cliente_id, min(month) AS cohort FROM am GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort,
       CAST((year(am.month) - year(c.cohort)) * 12 + month(am.month) - month(c.cohort) AS INTEGER) AS months_since,
       s.cohort_size, count(*) AS active
FROM am JOIN c USING (cliente_id) JOIN s USING (cohort)
GROUP BY c.cohort, months_since, s.cohort_size
