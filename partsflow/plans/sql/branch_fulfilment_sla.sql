-- Per branch and order month: delivered lines, on-time lines (0 to 7 days), undated lines.
WITH d AS (SELECT sucursal_id, (CASE WHEN regexp_full_match(fecha_orden, '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(fecha_orden, '%Y-%m-%d') AS DATE) END) AS o, (CASE WHEN regexp_full_match(fecha_entrega, '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(fecha_entrega, '%Y-%m-%d') AS DATE) END) AS e FROM ordenes)
SELECT sucursal_id, CAST(date_trunc('month', o) AS DATE) AS month, count(*) AS lines, count(e - o) AS delivered,
       count(*) FILTER (WHERE e - o BETWEEN 0 AND 7) AS on_time,
       count(*) FILTER (WHERE o IS NOT NULL AND e IS NULL) AS undated,
       CASE WHEN count(e - o) > 0 THEN CAST(count(*) FILTER (WHERE e - o BETWEEN 0 AND 7) AS DOUBLE) / count(e - o) END AS on_time_share
FROM d GROUP BY 1, 2
