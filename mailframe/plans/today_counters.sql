-- Today's inbox, unread and important counts per mailbox, zeros without mail.
WITH m AS (
  SELECT lower(user_email) AS k, labelIds AS labels, CAST(epoch_ms(internalDate) AS DATE) AS day
  FROM (SELECT user_email, id, first(labelIds) AS labelIds, first(internalDate) AS internalDate
        FROM raw_messages GROUP BY user_email, id)
), t AS (
  SELECT k,
         count(*) FILTER (WHERE coalesce(list_contains(labels, 'INBOX'), false) AND day = CAST({as_of} AS DATE)) AS total,
         count(*) FILTER (WHERE coalesce(list_contains(labels, 'INBOX'), false) AND day = CAST({as_of} AS DATE)
                          AND coalesce(list_contains(labels, 'UNREAD'), false)) AS unread,
         count(*) FILTER (WHERE coalesce(list_contains(labels, 'INBOX'), false) AND day = CAST({as_of} AS DATE)
                          AND coalesce(list_contains(labels, 'IMPORTANT'), false)) AS important
  FROM m GROUP BY k
)
SELECT b.user_id,
       CAST(coalesce(t.total, 0) AS BIGINT) AS today_total,
       CAST(coalesce(t.total, 0) AS BIGINT) AS today_received,
       CAST(coalesce(t.unread, 0) AS BIGINT) AS today_unread,
       CAST(coalesce(t.important, 0) AS BIGINT) AS today_important
FROM mailboxes b LEFT JOIN t ON t.k = lower(b.email)
