SELECT filter_key AS filter_name, [filter_key] AS keys FROM {{single_filters}}
UNION ALL
SELECT name, ['min' || name, 'max' || name]
FROM unnest(['Dr', 'As', 'Price', 'TotalOrganicTraffic', 'MonthlyOrganicTraffic',
             'OrganicTraffic', 'TotalTraffic', 'RefDomains',
             'AllChannelsTrafficTopCountry']) AS ranges(name)
UNION ALL
VALUES ('createdAt', ['createdAtFrom', 'createdAtTo'])
