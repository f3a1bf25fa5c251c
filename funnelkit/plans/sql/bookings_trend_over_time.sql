SELECT booking_date, source, bookings,
       CAST(sum(bookings) OVER (PARTITION BY source ORDER BY booking_date ASC NULLS LAST
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_bookings
FROM (
  SELECT CAST(booked_at AS DATE) AS booking_date, coalesce(channel, 'organic_unknown') AS source,
         CAST(count(booking_id) AS BIGINT) AS bookings
  FROM bookings GROUP BY 1, 2
)
