-- Top 5 of each request's user's mail by 0.3 cos(subject) + 0.7 cos(body) with the query vector.
WITH s AS (
  SELECT r.request_id, m.email_id, m.sender, m.subject, m.date,
         0.3 * CASE WHEN m.subject_embedding IS NULL OR len(m.subject_embedding) = 0 OR len(r.query_embedding) = 0 THEN 0.0
                    ELSE list_dot_product(CAST(m.subject_embedding AS DOUBLE[]), CAST(r.query_embedding AS DOUBLE[]))
                         / (sqrt(list_dot_product(CAST(m.subject_embedding AS DOUBLE[]), CAST(m.subject_embedding AS DOUBLE[])))
                            * sqrt(list_dot_product(CAST(r.query_embedding AS DOUBLE[]), CAST(r.query_embedding AS DOUBLE[]))) + 1e-10) END
       + 0.7 * CASE WHEN m.body_embedding IS NULL OR len(m.body_embedding) = 0 OR len(r.query_embedding) = 0 THEN 0.0
                    ELSE list_dot_product(CAST(m.body_embedding AS DOUBLE[]), CAST(r.query_embedding AS DOUBLE[]))
                         / (sqrt(list_dot_product(CAST(m.body_embedding AS DOUBLE[]), CAST(m.body_embedding AS DOUBLE[])))
                            * sqrt(list_dot_product(CAST(r.query_embedding AS DOUBLE[]), CAST(r.query_embedding AS DOUBLE[]))) + 1e-10) END
         AS score
  FROM chat_requests r JOIN mail_index m ON m.user_id = r.user_id
  WHERE r.query_embedding IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, email_id) AS rank FROM s
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, email_id, sender, subject, date, score AS similarity
FROM ranked WHERE rank <= 5
