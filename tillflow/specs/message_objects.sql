-- Each message with its key as text and, where its value is one JSON object, that object.
WITH texts AS MATERIALIZED (
    SELECT * REPLACE (try(decode(msg_key)) AS msg_key), try(decode(msg_value)) AS content
    FROM txn_messages
)
SELECT *,
       CASE WHEN regexp_matches(content, '^\s*\{') AND json_valid(content) THEN content END AS doc
FROM texts
