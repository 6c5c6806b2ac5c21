SELECT p.id AS project_id, email, name, created_at::DATE AS created
FROM {{projects}} p
JOIN {{users}} u ON u.id = p.user_id
ANTI JOIN {{prospects}} c ON c.project_id = p.id
