SELECT employee_email, employee_name, CAST(count(booking_id) AS BIGINT) AS total_meetings,
       CAST(count(DISTINCT CASE WHEN booked_at IS NOT NULL THEN (isoyear(booked_at), weekofyear(booked_at)) END) AS BIGINT) AS distinct_weeks,
       count(booking_id) / nullif(count(DISTINCT CASE WHEN booked_at IS NOT NULL THEN (isoyear(booked_at), weekofyear(booked_at)) END), 0) AS meetings_per_week
FROM bookings WHERE employee_email IS NOT NULL GROUP BY 1, 2
