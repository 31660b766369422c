-- Mail sent today and drafts of any date, per mailbox.
WITH m AS (
  SELECT lower(user_email) AS k, labelIds AS labels, CAST(epoch_ms(internalDate) AS DATE) AS day
  FROM (SELECT user_email, id, first(labelIds) AS labelIds, first(internalDate) AS internalDate
        FROM raw_messages GROUP BY user_email, id)
), t AS (
  SELECT k,
         count(*) FILTER (WHERE coalesce(list_contains(labels, 'SENT'), false) AND day = CAST({as_of} AS DATE)) AS sent,
         count(*) FILTER (WHERE coalesce(list_contains(labels, 'DRAFT'), false)) AS drafts
  FROM m GROUP BY k
)
SELECT b.user_id,
       CAST(coalesce(t.sent, 0) AS BIGINT) AS sent_today,
       CAST(coalesce(t.drafts, 0) AS BIGINT) AS drafts
FROM mailboxes b LEFT JOIN t ON t.k = lower(b.email)
