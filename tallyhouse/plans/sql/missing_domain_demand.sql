SELECT name AS domain, count(*) AS searches,
       count(DISTINCT make_timestamp(epoch_us(created_at))::DATE) AS days,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM (
    SELECT created_at,
           lower(trim(domain, ' ')).regexp_replace('^https?://', '').regexp_replace('^www\.', '')
               .split_part('/', 1) AS name
    FROM not_found_domains
)
WHERE contains(name, '.') AND name NOT IN (SELECT h.domain FROM domain_history h)
GROUP BY name
