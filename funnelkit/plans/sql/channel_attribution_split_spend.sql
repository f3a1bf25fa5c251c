SELECT coalesce(b.channel, 'organic_unknown') AS source, b.campaign_raw AS campaign,
       CAST(count(b.booking_id) AS BIGINT) AS bookings, coalesce(sum(x.share), 0.0) AS total_spend,
       coalesce(sum(x.share), 0.0) / nullif(count(b.booking_id), 0) AS cost_per_booking
FROM bookings b
LEFT JOIN (
  SELECT d.channel, d.day, coalesce(s.spend, 0.0) / d.n AS share
  FROM (SELECT channel, CAST(booked_at AS DATE) AS day, count(*) AS n FROM bookings
        WHERE channel IS NOT NULL AND booked_at IS NOT NULL GROUP BY 1, 2) d
  JOIN spend s ON s.channel = d.channel AND s.date = d.day
) x ON x.channel = b.channel AND x.day = CAST(b.booked_at AS DATE)
GROUP BY 1, 2
