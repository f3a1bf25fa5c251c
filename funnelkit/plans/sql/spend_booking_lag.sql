SELECT channel, CAST(lag AS INTEGER) AS lag_days, count(n) AS days,
       CASE WHEN count(DISTINCT amount) FILTER (WHERE n IS NOT NULL) > 1 AND count(DISTINCT n) > 1 THEN corr(amount, n) END AS correlation
FROM (
  SELECT s.channel, lag, s.spend AS amount,
         CASE WHEN s.date + CAST(lag AS INTEGER) <= DATE '2026-02-28' THEN coalesce(b.n, 0) END AS n
  FROM spend s CROSS JOIN range(15) AS lags(lag)
  LEFT JOIN (
    SELECT coalesce(channel, 'organic_unknown') AS source, CAST(booked_at AS DATE) AS day, count(booking_id) AS n FROM bookings GROUP BY ALL
  ) b ON b.source = s.channel AND b.day = s.date + CAST(lag AS INTEGER)
  WHERE s.channel IS NOT NULL AND s.spend IS NOT NULL AND s.date BETWEEN DATE '2025-03-01' AND DATE '2026-02-28'
)
GROUP BY channel, lag
