-- Flattened spend elements of usable files, and the table deduplicated with the oldest file winning.
spend_arrays AS (
  SELECT source_file, json_extract(body, '$[*]') AS es FROM spend_files
  WHERE json_valid(body) AND json_type(body) = 'ARRAY'
),
spend_usable AS (
  SELECT * FROM spend_arrays WHERE list_bool_and(list_transform(es, lambda x: json_type(x) = 'OBJECT'))
),
spend_elems AS (
  SELECT source_file, CAST(generate_subscripts(es, 1) - 1 AS INTEGER) AS pos, unnest(es) AS e FROM spend_usable
),
spend_rows AS (
  SELECT source_file, pos,
    CASE WHEN json_type(e, '$.date') = 'VARCHAR' AND regexp_full_match(e->>'$.date', '\d{4}-\d{2}-\d{2}')
         THEN try_cast(e->>'$.date' AS DATE) END AS date,
    e->>'$.channel' AS channel,
    CASE WHEN json_type(e, '$.spend') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(e->>'$.spend' AS DOUBLE)
         WHEN json_type(e, '$.spend') = 'VARCHAR' AND regexp_full_match(e->>'$.spend', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(e->>'$.spend' AS DOUBLE) END AS spend
  FROM spend_elems
),
spend AS (
  SELECT date, channel, spend, source_file FROM (
    SELECT *, row_number() OVER (PARTITION BY channel, date ORDER BY source_file, pos) AS rn FROM spend_rows
  ) WHERE rn = 1
)
