SELECT domain, metric, observed_at AS changed_at, lag(observed_at) OVER series AS previous_at,
       lag(max(value)) OVER series AS old_value, max(value) AS new_value,
       100 * (new_value - old_value) / nullif(old_value, 0) AS change_pct
FROM domain_history
WHERE NOT isnan(value)
GROUP BY domain, metric, observed_at
WINDOW series AS (PARTITION BY domain, metric ORDER BY observed_at)
QUALIFY old_value <> new_value
