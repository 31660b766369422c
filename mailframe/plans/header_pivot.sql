-- Subject, From, To and Date of each export's top-level headers: last match ignoring case, else ''.
SELECT user_email, id,
       coalesce(list_filter(payload.headers, lambda h: lower(h.name) = 'subject')[-1].value, '') AS subject,
       coalesce(list_filter(payload.headers, lambda h: lower(h.name) = 'from')[-1].value, '') AS "from",
       coalesce(list_filter(payload.headers, lambda h: lower(h.name) = 'to')[-1].value, '') AS "to",
       coalesce(list_filter(payload.headers, lambda h: lower(h.name) = 'date')[-1].value, '') AS date_header
FROM raw_messages
