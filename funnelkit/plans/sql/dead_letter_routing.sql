WITH a AS (SELECT DISTINCT * FROM message_attempts),
r AS (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY attempted_at, succeeded, error) AS rn FROM a),
h AS (SELECT message_id, count(*) AS n, count(*) FILTER (WHERE NOT succeeded) AS f, max(attempted_at) AS third
      FROM r WHERE rn <= 3 GROUP BY 1),
t AS (SELECT message_id, count(*) AS attempts, count(*) FILTER (WHERE NOT succeeded) AS failures,
             bool_or(succeeded) AS any_success FROM a GROUP BY 1)
SELECT t.message_id, CAST(t.attempts AS BIGINT) AS attempts, CAST(t.failures AS BIGINT) AS failures,
       CASE WHEN h.n = 3 AND h.f = 3 THEN 'dead' WHEN t.any_success THEN 'done' ELSE 'retry' END AS status,
       CASE WHEN h.n = 3 AND h.f = 3 THEN timezone('UTC', h.third) END AS dead_at,
       CASE WHEN h.n = 3 AND h.f = 3 THEN timezone('UTC', h.third) + INTERVAL 14 DAY END AS expires_at
FROM t JOIN h USING (message_id)
