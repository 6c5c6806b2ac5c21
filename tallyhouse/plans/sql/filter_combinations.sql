WITH RECURSIVE requests AS (
    SELECT row_number() OVER () AS request, if(plan = 'free', 'free', 'paid') AS segment, email, used
    FROM {{list_requests}}
    WHERE starts_with(url, '/api/domains/list?')
), uses AS MATERIALIZED (
    SELECT request, segment, email, total, filter_name,
           count(*) OVER (PARTITION BY segment, filter_name) / total AS own_share
    FROM (SELECT *, count(*) OVER (PARTITION BY segment) AS total FROM requests)
    JOIN {{filter_groups}} ON list_has_any(used, keys)
), subsets AS (
    SELECT request, segment, email, total, [filter_name] AS names, own_share AS expected FROM uses
    UNION ALL
    SELECT s.request, s.segment, s.email, s.total, names || [filter_name], expected * own_share
    FROM subsets s JOIN uses u ON u.request = s.request AND filter_name > names[-1]
)
SELECT segment, array_to_string(names, '+') AS filters, len(names)::INT AS filter_count,
       count(*) AS requests, count(DISTINCT email) AS users, count(*) / total AS share,
       count(*) / total / any_value(expected) AS lift
FROM subsets
WHERE len(names) > 1
GROUP BY segment, names, total
HAVING count(*) * 100 >= total
