SELECT msg_offset,
       enqueued_at,
       CASE WHEN json_valid(body) THEN 'not_object' ELSE 'invalid_json' END AS reason
FROM queue_messages
WHERE CASE WHEN json_valid(body) THEN json_type(body) <> 'OBJECT' ELSE true END
