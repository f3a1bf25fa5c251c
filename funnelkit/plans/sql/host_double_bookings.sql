WITH docs AS (
  SELECT source_file, landed_at, body,
         nullif(regexp_extract(regexp_extract(regexp_replace(body->>'$.payload.uri', '^([A-Za-z][A-Za-z0-9+.\-]*:)?//[^/?#]*', ''), '^([^?#]*)', 1), '([^/]+)/*$', 1), '') AS booking_id
  FROM booking_files WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
latest AS (
  SELECT * FROM docs WHERE booking_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY landed_at DESC, source_file DESC) = 1
),
timed AS (
  SELECT coalesce('e' || (body->>'$.payload.scheduled_event.uri'), 'b' || booking_id) AS meeting, body,
         body->>'$.payload.scheduled_event.start_time' AS s, body->>'$.payload.scheduled_event.end_time' AS e
  FROM latest WHERE (body->>'$.payload.status') IS DISTINCT FROM 'canceled'
),
hosted AS (
  SELECT meeting, unnest(json_extract(body, '$.payload.scheduled_event.event_memberships[*]')) AS member,
         timezone('UTC', try_cast(s AS TIMESTAMPTZ)) AS starts, timezone('UTC', try_cast(e AS TIMESTAMPTZ)) AS ends
  FROM timed
  WHERE regexp_full_match(s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
    AND regexp_full_match(e, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
),
meetings AS (
  SELECT DISTINCT member->>'$.user_email' AS host, meeting, starts, ends FROM hosted
  WHERE json_type(member, '$.user_email') = 'VARCHAR' AND ends > starts
),
-- Times shared by two meetings, merged where they touch or overlap.
shared AS (
  SELECT DISTINCT a.host, greatest(a.starts, b.starts) AS lo, least(a.ends, b.ends) AS hi
  FROM meetings a JOIN meetings b ON a.host = b.host AND a.starts < b.ends AND b.starts < a.ends AND (a.meeting, a.starts, a.ends) <> (b.meeting, b.starts, b.ends)
),
marked AS (
  SELECT *, CASE WHEN lo <= max(hi) OVER (PARTITION BY host ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS opens
  FROM shared
),
clashes AS (
  SELECT host, min(lo) AS lo, max(hi) AS hi
  FROM (SELECT *, sum(opens) OVER (PARTITION BY host ORDER BY lo, hi ROWS UNBOUNDED PRECEDING) AS clash FROM marked)
  GROUP BY host, clash
)
SELECT c.host AS employee_email, c.lo AS clash_from, c.hi AS clash_to, count(*) AS meetings,
       max((SELECT count(*) FROM meetings o WHERE o.host = c.host AND o.starts <= greatest(m.starts, c.lo) AND o.ends > greatest(m.starts, c.lo))) AS most_at_once
FROM clashes c JOIN meetings m ON m.host = c.host AND m.starts < c.hi AND m.ends > c.lo
GROUP BY ALL
