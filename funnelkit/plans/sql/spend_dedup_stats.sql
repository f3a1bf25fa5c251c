SELECT CAST(count(*) AS BIGINT) AS rows_before,
       CAST((SELECT count(*) FROM (SELECT DISTINCT channel, date FROM spend_rows)) AS BIGINT) AS rows_after,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT channel, date FROM spend_rows)) AS BIGINT) AS rows_removed
FROM spend_rows
