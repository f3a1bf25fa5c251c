SELECT day, amount AS spend, leads, n AS bookings, amount / nullif(leads, 0) AS cost_per_lead, amount / nullif(n, 0) AS cost_per_booking
FROM (
  SELECT day, CAST(sum(amount) AS DOUBLE) AS amount, CAST(sum(lead) AS BIGINT) AS leads, CAST(sum(booking) AS BIGINT) AS n
  FROM (
    SELECT date AS day, CAST(spend AS DECIMAL(28,9)) AS amount, 0 AS lead, 0 AS booking FROM spend
    UNION ALL
    SELECT CASE WHEN regexp_full_match(left(date_created, 10), '\d{4}-\d{2}-\d{2}') THEN try_cast(left(date_created, 10) AS DATE) END, NULL, 1, 0 FROM stored_leads
    UNION ALL
    SELECT CAST(booked_at AS DATE), NULL, 0, CASE WHEN booking_id IS NULL THEN 0 ELSE 1 END FROM bookings
  )
  GROUP BY day
)
