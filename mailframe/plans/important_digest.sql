-- Web answer-context per request: briefing requests get nothing; others the user's three newest important mails.
WITH ranked AS (
  SELECT user_id, email_id, substr(body, 1, 500) AS body,
         row_number() OVER (PARTITION BY user_id ORDER BY date DESC NULLS LAST, email_id) AS r
  FROM mail_index
  WHERE user_id IS NOT NULL AND coalesce(is_important, false)
), newest AS (
  SELECT user_id, list(email_id ORDER BY r) AS ids, list(body ORDER BY r) AS bodies
  FROM ranked WHERE r <= 3 GROUP BY user_id
), routed AS (
  SELECT request_id, user_id,
         CASE WHEN contains(lower(message), 'good morning') OR contains(lower(message), 'briefing')
                   OR contains(lower(message), 'what do i need to know') THEN 'briefing' ELSE 'context' END AS route
  FROM chat_requests
)
SELECT q.request_id, q.route,
       CAST(CASE WHEN q.route = 'context' AND n.ids IS NOT NULL THEN len(n.ids) ELSE 0 END AS INTEGER) AS n,
       CASE WHEN q.route = 'context' AND n.ids IS NOT NULL THEN n.ids ELSE [] END AS email_ids,
       CASE WHEN q.route = 'context' AND n.ids IS NOT NULL THEN n.bodies ELSE [] END AS bodies
FROM routed q LEFT JOIN newest n ON n.user_id = q.user_id
