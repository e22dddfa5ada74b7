-- Text forms of every stored date.
SELECT DISTINCT CAST(fecha AS DATE) AS price_date,
       strftime(fecha, '%Y-%m-%d') AS iso,
       strftime(fecha, '%Y%m%d') AS compact,
       strftime(fecha, '%d/%m/%Y') AS display,
       strftime(fecha, '%Y-%m-%d') || 'T00:00:00' AS request_start,
       strftime(fecha, '%Y-%m-%d') || 'T23:59:59' AS request_end
FROM stored_prices
