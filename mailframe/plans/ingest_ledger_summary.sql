-- Per mailbox of the ingest ledger: distinct processed ids and the last run.
SELECT user_email,
       CAST(count(DISTINCT message_id) AS BIGINT) AS total_processed,
       max(ingested_at) AS last_run
FROM ingest_ledger
GROUP BY user_email
