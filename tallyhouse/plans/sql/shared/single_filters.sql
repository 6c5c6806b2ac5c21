SELECT unnest([
    'categories', 'languages', 'databases', 'linkFollow', 'keyword', 'sponsored', 'niches',
    'resources', 'favorites', 'tags', 'notes', 'blacklist', 'verified', 'countryTrafficPresent'
]) AS filter_key
