SELECT source, count(*) AS bookings, count(*) FILTER (WHERE status = 'canceled') AS canceled,
       count(*) FILTER (WHERE rescheduled) AS rescheduled, count(*) FILTER (WHERE status IS DISTINCT FROM 'canceled') AS standing,
       count(*) FILTER (WHERE status = 'canceled') / count(*) AS canceled_share
FROM (
  SELECT coalesce(b.channel, 'organic_unknown') AS source, b.status, b.rescheduled
  FROM bookings b JOIN booking_files f USING (source_file)
  WHERE b.booking_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY b.booking_id ORDER BY f.landed_at DESC, b.source_file DESC) = 1
)
GROUP BY source
