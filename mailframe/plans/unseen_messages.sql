-- Distinct exported messages whose id is not in that mailbox's ingest ledger.
SELECT DISTINCT r.user_email, r.id
FROM raw_messages r
WHERE NOT EXISTS (
  SELECT 1 FROM ingest_ledger l WHERE l.user_email = r.user_email AND l.message_id = r.id
)
