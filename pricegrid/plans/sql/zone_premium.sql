-- Each series against the mean of the other zones of its indicator, hour by hour.
WITH a AS (
  SELECT series_id, CAST(fecha AS DATE) AS d, hora, CAST(precio_kwh AS DECIMAL(20, 10)) AS p
  FROM price_history WHERE precio_kwh IS NOT NULL AND NOT isnan(precio_kwh)
  UNION ALL SELECT series_id, fecha, hora, precio_kwh FROM stored_prices
), h AS (
  SELECT indicator_id, series_id, d, hora, avg(p) AS p FROM a JOIN price_series USING (series_id) GROUP BY ALL
), m AS (
  SELECT x.series_id, x.d, x.hora, round(any_value(x.p), 5) AS price, round(avg(y.p), 5) AS market
  FROM h x JOIN h y ON y.indicator_id = x.indicator_id AND y.d = x.d AND y.hora = x.hora
                   AND y.series_id <> x.series_id
  GROUP BY ALL
)
SELECT series_id, count(*) AS hours, avg(price - market) AS avg_premium,
       100.0 * count(*) FILTER (WHERE price < market) / count(*) AS cheaper_pct,
       CASE WHEN min(price) < max(price) AND min(market) < max(market) THEN corr(price, market) END AS correlation
FROM m GROUP BY series_id
