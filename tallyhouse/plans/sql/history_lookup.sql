SELECT domain, metric, observed_at, value FROM domain_history WHERE domain = 'frontpage.example'
