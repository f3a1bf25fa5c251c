SELECT CAST(booked_at AS DATE) AS booking_date, coalesce(channel, 'organic_unknown') AS source,
       CAST(count(booking_id) AS BIGINT) AS bookings
FROM bookings GROUP BY 1, 2
