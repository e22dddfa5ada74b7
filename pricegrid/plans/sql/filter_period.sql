-- Every history row of the default period (the whole stored span), NaN read as null.
WITH h AS (
  SELECT series_id, CAST(fecha AS DATE) AS price_date, hora AS price_hour,
         CASE WHEN isnan(precio_kwh) THEN NULL ELSE precio_kwh END AS price, unidad AS unit
  FROM price_history
)
SELECT series_id, price_date, CAST(price_hour AS INTEGER) AS price_hour,
       CAST(price AS DOUBLE) AS price, unit
FROM h
