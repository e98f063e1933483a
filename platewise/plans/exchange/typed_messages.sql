-- Every message with its JSON, if it is JSON, and its event type, if it names one.
SELECT *, CASE WHEN json_type(doc, '$.event_type') = 'VARCHAR' THEN doc ->> '$.event_type' END AS event_type
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM event_log)
