SELECT * EXCLUDE (entry),
       [(v ->> 'value') FOR v IN json_extract(entry, '$.dimension_values[*]')] AS d,
       [(v ->> 'value') FOR v IN json_extract(entry, '$.metric_values[*]')] AS m
FROM {{report_rows}}
