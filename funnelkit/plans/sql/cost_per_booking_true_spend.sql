SELECT t.channel, t.total_spend, CAST(coalesce(d.n, 0) AS BIGINT) AS bookings,
       t.total_spend / nullif(coalesce(d.n, 0), 0) AS cost_per_booking
FROM (SELECT channel, CAST(sum(CAST(spend AS DECIMAL(28,9))) AS DOUBLE) AS total_spend FROM spend GROUP BY channel) t
LEFT JOIN (
  SELECT b.channel, count(DISTINCT b.booking_id) AS n FROM bookings b
  WHERE EXISTS (SELECT 1 FROM spend s WHERE s.channel = b.channel AND s.date = CAST(b.booked_at AS DATE))
  GROUP BY b.channel
) d ON d.channel = t.channel
