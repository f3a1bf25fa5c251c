SELECT channel, date, CAST(count(DISTINCT spend) AS BIGINT) AS distinct_amounts FROM spend_rows
WHERE channel IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT spend) > 1
