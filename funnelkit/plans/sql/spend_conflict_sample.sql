SELECT channel, date, CAST((SELECT count(*) FROM (SELECT channel, date FROM spend_rows
         WHERE channel IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT spend) > 1)) AS BIGINT) AS total_conflicts
FROM (SELECT channel, date FROM spend_rows WHERE channel IS NOT NULL AND date IS NOT NULL
      GROUP BY 1, 2 HAVING count(DISTINCT spend) > 1 ORDER BY channel, date LIMIT 10)
