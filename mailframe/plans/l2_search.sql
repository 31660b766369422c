-- Top 5 of each request's user's mail by Euclidean distance of body and query vectors.
WITH s AS (
  SELECT r.request_id, m.email_id, m.sender, m.subject, m.date,
         sqrt(list_sum(list_transform(list_zip(CAST(m.body_embedding AS DOUBLE[]), CAST(r.query_embedding AS DOUBLE[])),
                                      lambda x: (x[1] - x[2]) * (x[1] - x[2])))) AS distance
  FROM chat_requests r JOIN mail_index m ON m.user_id = r.user_id
  WHERE r.query_embedding IS NOT NULL AND m.body_embedding IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(distance, 6), email_id) AS rank FROM s
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, email_id, sender, subject, date, round(1 - distance, 3) AS similarity
FROM ranked WHERE rank <= 5
