-- Distinct inbox messages received in the seven days before as_of.
SELECT DISTINCT user_email, id, epoch_ms(internalDate) AS received_at
FROM raw_messages
WHERE coalesce(list_contains(labelIds, 'INBOX'), false)
  AND epoch_ms(internalDate) > {as_of} - INTERVAL 7 DAY
