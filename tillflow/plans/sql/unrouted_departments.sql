-- The edit distance counts bytes here, so each character beyond ASCII is made one byte first.
SELECT department, count(*) AS purchase_count, count(DISTINCT store_id) AS store_count,
       list_filter(
           ['coffee', 'electronics'],
           lambda topic:
               levenshtein(regexp_replace(lower(department), '[^ -~]', '?', 'g'), topic) <= 2
       )[1] AS near_topic
FROM carded_records
WHERE branch IS NULL
GROUP BY department
