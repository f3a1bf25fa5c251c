SELECT employee_email, employee_name, CAST(count(booking_id) AS BIGINT) AS total_meetings,
       CAST(count(DISTINCT weekofyear(booked_at)) AS BIGINT) AS distinct_weeks,
       count(booking_id) / nullif(count(DISTINCT weekofyear(booked_at)), 0) AS meetings_per_week
FROM bookings WHERE employee_email IS NOT NULL GROUP BY 1, 2
