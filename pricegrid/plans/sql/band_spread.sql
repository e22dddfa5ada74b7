-- Percent gap between the highest and lowest band mean per series.
WITH h AS (
  SELECT series_id, CAST(fecha AS DATE) AS price_date, hora AS price_hour,
         CASE WHEN isnan(precio_kwh) THEN NULL ELSE precio_kwh END AS price, unidad AS unit
  FROM price_history
), bands AS (
  SELECT * FROM (VALUES ('Valle (0-7h)', 1, 0, 7), ('Llano (8-17h)', 2, 8, 17),
                        ('Punta (18-23h)', 3, 18, 23)) AS b(band, band_order, lo, hi)
), series AS (SELECT DISTINCT series_id FROM h), bm AS (
  SELECT s.series_id, b.band, b.band_order,
         avg(h.price) AS a, sum(CAST(h.price AS DECIMAL(30, 10))) / count(h.price) AS ex
  FROM series s CROSS JOIN bands b
  LEFT JOIN h ON h.series_id = s.series_id AND h.price_hour BETWEEN b.lo AND b.hi
  GROUP BY s.series_id, b.band, b.band_order
), ext AS (
  SELECT s.series_id,
         first(band ORDER BY ex DESC, band_order ASC) FILTER (WHERE ex IS NOT NULL) AS dearest_band,
         first(a ORDER BY ex DESC, band_order ASC) FILTER (WHERE ex IS NOT NULL) AS dearest_avg,
         first(band ORDER BY ex ASC, band_order ASC) FILTER (WHERE ex IS NOT NULL) AS cheapest_band,
         first(a ORDER BY ex ASC, band_order ASC) FILTER (WHERE ex IS NOT NULL) AS cheapest_avg
  FROM series s LEFT JOIN bm ON bm.series_id = s.series_id GROUP BY s.series_id
)
SELECT series_id, CAST(dearest_avg AS DOUBLE) AS max_band_avg, CAST(cheapest_avg AS DOUBLE) AS min_band_avg,
       CAST((dearest_avg - cheapest_avg) / NULLIF(cheapest_avg, 0) * 100 AS DOUBLE) AS spread_pct
FROM ext
