-- Number of orders per order size (rows per orden_id).
SELECT CAST(size AS INTEGER) AS size, count(*) AS orders, CAST(size * count(*) AS BIGINT) AS lines
FROM (SELECT orden_id, count(*) AS size FROM ordenes GROUP BY orden_id) s
GROUP BY size
