-- Share of customers without a second order after so many days.
WITH d AS (
  SELECT DISTINCT cliente_id, CASE WHEN regexp_full_match(fecha_orden, '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}')
         THEN CAST(TRY_STRPTIME(fecha_orden, '%Y-%m-%d') AS DATE) END AS day
  FROM ordenes WHERE cliente_id IS NOT NULL AND cliente_id <> 'CL-000GENERAL'
), c AS (
  SELECT cliente_id, min(day) AS first_day, (SELECT min(day) FROM d AS later WHERE later.cliente_id = d.cliente_id AND later.day > min(d.day) AND day <= DATE '2022-01-02') AS second_day
  FROM d WHERE day <= DATE '2022-01-02' GROUP BY cliente_id
), w AS (SELECT coalesce(second_day, DATE '2022-01-02') - first_day AS days, second_day IS NOT NULL AS again FROM c),
r AS (SELECT days, count(*) AS reordered, (SELECT count(*) FROM w AS o WHERE o.days >= w.days) AS at_risk FROM w WHERE again GROUP BY days)
SELECT CAST(days AS INTEGER) AS days, at_risk, reordered,
       (SELECT product(1 - e.reordered / e.at_risk) FROM r AS e WHERE e.days <= r.days) AS waiting_share
FROM r
