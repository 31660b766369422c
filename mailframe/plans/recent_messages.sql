-- Each request's 20 newest mails of its user, newest first, ties by id.
WITH ranked AS (
  SELECT email_id, user_id, sender, subject, date,
         row_number() OVER (PARTITION BY user_id ORDER BY date DESC NULLS LAST, email_id) AS rank
  FROM mail_index WHERE user_id IS NOT NULL
)
SELECT r.request_id, CAST(m.rank AS INTEGER) AS rank, m.email_id, m.sender, m.subject, m.date, 1.0 AS similarity
FROM chat_requests r JOIN ranked m ON m.user_id = r.user_id
WHERE m.rank <= 20
