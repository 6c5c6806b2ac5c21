SELECT id AS task_id, name, order_number, order_type, domain, amount_usd, customer_email,
       f.status.status AS status, f.status.type AS status_type,
       epoch_ms(TRY_CAST(date_created AS BIGINT)) AS date_created,
       epoch_ms(TRY_CAST(date_updated AS BIGINT)) AS date_updated,
       epoch_ms(TRY_CAST(date_done AS BIGINT)) AS date_done,
       creator.id AS creator_id, creator.username AS creator_name, creator.email AS creator_email,
       coalesce(list_aggregate([a.username FOR a IN assignees], 'string_agg', ', '), '')
           AS assignee_names,
       coalesce(list_aggregate([a.email FOR a IN assignees], 'string_agg', ', '), '')
           AS assignee_emails,
       text_content AS description, url, coalesce(len(attachments), 0)::INT AS attachment_count,
       fetched_at AS synced_at
FROM {{replayed_fetches}} f JOIN {{task_title_fields}} USING (fetch_id)
WHERE outcome <> 'unchanged'
QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY id)
