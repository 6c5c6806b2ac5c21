SELECT * FROM {{recent_requests}} WHERE plan = 'free' AND email IS NOT NULL
