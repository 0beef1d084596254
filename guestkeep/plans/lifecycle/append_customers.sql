WITH checked AS (
    SELECT DISTINCT message_id, customer_id AS sent_id,
           CASE WHEN join_date IS NULL OR age IS NULL OR job_category IS NULL THEN 'missing_value'
                WHEN length(job_category) > 50 THEN 'too_long' END AS fault
    FROM customer_feed
), decided AS (
    SELECT *, coalesce(fault, if(
               sent_id IN (SELECT customer_id FROM customers)
               OR sent_id IS NOT NULL AND row_number() OVER (PARTITION BY sent_id, fault ORDER BY message_id) > 1,
               'duplicate_id', 'appended')) AS outcome
    FROM checked
), highest AS (
    SELECT coalesce(max(customer_id), 0) FROM (FROM customers UNION ALL BY NAME FROM customer_feed)
)
SELECT message_id, outcome,
       if(id_assigned, (FROM highest) + row_number() OVER (PARTITION BY id_assigned ORDER BY message_id), sent_id)
           AS customer_id,
       id_assigned
FROM (SELECT *, outcome = 'appended' AND sent_id IS NULL AS id_assigned FROM decided)
