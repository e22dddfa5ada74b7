-- Statistics per series and tariff band, every band present, threshold 150.
WITH h AS (
  SELECT series_id, CAST(fecha AS DATE) AS price_date, hora AS price_hour,
         CASE WHEN isnan(precio_kwh) THEN NULL ELSE precio_kwh END AS price, unidad AS unit
  FROM price_history
), bands AS (
  SELECT * FROM (VALUES ('Valle (0-7h)', 1, 0, 7), ('Llano (8-17h)', 2, 8, 17),
                        ('Punta (18-23h)', 3, 18, 23)) AS b(band, band_order, lo, hi)
), series AS (SELECT DISTINCT series_id FROM h), grid AS (SELECT s.series_id, b.* FROM series s CROSS JOIN bands b)
SELECT g.series_id, g.band, CAST(g.band_order AS INTEGER) AS band_order,
       CAST(avg(h.price) AS DOUBLE) AS avg_price, CAST(max(h.price) AS DOUBLE) AS max_price,
       CAST(min(h.price) AS DOUBLE) AS min_price, CAST(stddev_samp(h.price) AS DOUBLE) AS std_price,
       CAST(count(h.price_hour) FILTER (WHERE h.price > 150) AS BIGINT) AS high_hours,
       CAST(count(h.price_hour) AS BIGINT) AS total_hours,
       CAST(100.0 * count(h.price_hour) FILTER (WHERE h.price > 150)
            / NULLIF(count(h.price_hour), 0) AS DOUBLE) AS high_pct
FROM grid g
LEFT JOIN h ON h.series_id = g.series_id AND h.price_hour BETWEEN g.lo AND g.hi
GROUP BY g.series_id, g.band, g.band_order
