-- Mean price per series and hour of day, labelled with its band.
WITH h AS (
  SELECT series_id, CAST(fecha AS DATE) AS price_date, hora AS price_hour,
         CASE WHEN isnan(precio_kwh) THEN NULL ELSE precio_kwh END AS price, unidad AS unit
  FROM price_history
)
SELECT series_id,
       CASE WHEN price_hour BETWEEN 0 AND 7 THEN 'Valle (0-7h)'
            WHEN price_hour BETWEEN 8 AND 17 THEN 'Llano (8-17h)'
            WHEN price_hour BETWEEN 18 AND 23 THEN 'Punta (18-23h)' END AS band,
       CAST(price_hour AS INTEGER) AS price_hour, CAST(avg(price) AS DOUBLE) AS avg_price
FROM h GROUP BY series_id, price_hour
