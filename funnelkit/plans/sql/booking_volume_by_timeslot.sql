SELECT CAST(hour(booked_at) AS BIGINT) AS hour_of_day, CAST(isodow(booked_at) AS BIGINT) AS day_of_week,
       CAST(count(booking_id) AS BIGINT) AS bookings
FROM bookings GROUP BY 1, 2
