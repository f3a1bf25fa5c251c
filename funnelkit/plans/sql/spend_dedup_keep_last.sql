SELECT date, channel, spend, source_file FROM (
  SELECT *, row_number() OVER (PARTITION BY channel, date ORDER BY source_file DESC, pos DESC) AS rn FROM spend_rows
) WHERE rn = 1
