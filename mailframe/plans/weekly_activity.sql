-- Inbox mail per day, Monday to Sunday of the week of as_of, zero-filled; later days count 0.
WITH m AS (
  SELECT lower(user_email) AS k, CAST(epoch_ms(internalDate) AS DATE) AS day
  FROM (SELECT user_email, id, first(labelIds) AS labelIds, first(internalDate) AS internalDate
        FROM raw_messages GROUP BY user_email, id)
  WHERE coalesce(list_contains(labelIds, 'INBOX'), false)
), d AS (
  SELECT i AS day_index, CAST(date_trunc('week', CAST({as_of} AS DATE)) AS DATE) + CAST(i - 1 AS INTEGER) AS day
  FROM range(1, 8) r(i)
)
SELECT b.user_id,
       CAST(d.day_index AS INTEGER) AS day_index,
       ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][d.day_index] AS day,
       strftime(d.day, '%-d %b') AS label,
       CAST((SELECT count(*) FROM m WHERE m.k = lower(b.email) AND m.day = d.day
             AND d.day <= CAST({as_of} AS DATE)) AS BIGINT) AS count
FROM mailboxes b CROSS JOIN d
