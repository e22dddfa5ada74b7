-- Weekday number (Monday 0) and English and Spanish names of every history date.
WITH d AS (SELECT DISTINCT CAST(fecha AS DATE) AS price_date FROM price_history)
SELECT price_date,
       CAST(isodow(price_date) - 1 AS INTEGER) AS weekday,
       dayname(price_date) AS weekday_en,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(price_date)] AS weekday_es
FROM d
