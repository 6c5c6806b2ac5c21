SELECT filter_key FROM {{single_filters}}
UNION ALL
SELECT unnest(['type', 'minRefDomains', 'createdAtFrom'])
UNION ALL
SELECT unnest(['min' || name, 'max' || name])
FROM unnest(['Dr', 'As', 'Price', 'TotalOrganicTraffic', 'TotalTraffic', 'MonthlyOrganicTraffic',
             'OrganicTraffic']) AS ranges(name)
