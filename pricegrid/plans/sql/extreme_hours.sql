-- Hours with the highest and lowest mean per series; earliest hour on ties.
WITH h AS (
  SELECT series_id, CAST(fecha AS DATE) AS price_date, hora AS price_hour,
         CASE WHEN isnan(precio_kwh) THEN NULL ELSE precio_kwh END AS price, unidad AS unit
  FROM price_history
), m AS (
  SELECT series_id, price_hour, avg(price) AS a,
         sum(CAST(price AS DECIMAL(30, 10))) / count(price) AS ex
  FROM h GROUP BY series_id, price_hour
)
SELECT series_id,
       CAST(first(price_hour ORDER BY ex DESC, price_hour ASC) AS INTEGER) AS max_hour,
       CAST(first(a ORDER BY ex DESC, price_hour ASC) AS DOUBLE) AS max_avg,
       CAST(first(price_hour ORDER BY ex ASC, price_hour ASC) AS INTEGER) AS min_hour,
       CAST(first(a ORDER BY ex ASC, price_hour ASC) AS DOUBLE) AS min_avg
FROM m WHERE ex IS NOT NULL GROUP BY series_id
