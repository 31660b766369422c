-- Spam and importance flags from each topic record's labels.
WITH p AS (
  SELECT topic, kafka_partition, kafka_offset,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
              THEN try_cast(json_extract(value, '$.labels') AS VARCHAR[]) END AS labels
  FROM mail_stream
)
SELECT topic, kafka_partition, kafka_offset,
       coalesce(list_contains(labels, 'SPAM'), false) AS is_spam,
       NOT coalesce(list_contains(labels, 'SPAM'), false)
         AND coalesce(list_contains(labels, 'IMPORTANT') OR list_contains(labels, 'STARRED'), false) AS is_important
FROM p
