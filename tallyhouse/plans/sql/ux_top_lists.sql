SELECT site, table_name[4:] AS list_name,
       row_number() OVER (
           PARTITION BY site, table_name ORDER BY sum(quantity) DESC, name NULLS LAST
       )::INT AS rank,
       name, sum(quantity)::BIGINT AS total
FROM {{ux_breakdown_sync}}
GROUP BY site, table_name, name
QUALIFY rank <= CASE table_name WHEN 'ux_countries' THEN 10 WHEN 'ux_pages' THEN 20 END
