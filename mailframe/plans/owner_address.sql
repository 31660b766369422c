-- First address-shaped text of each topic record's To header, lower-cased.
WITH p AS (
  SELECT topic, kafka_partition, kafka_offset,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
              THEN json_extract_string(value, '$.recipient') END AS recipient
  FROM mail_stream
)
SELECT topic, kafka_partition, kafka_offset,
       coalesce(lower(regexp_extract(recipient, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+', 0)), '') AS owner_address
FROM p
