-- Ids are free within a run; here, as in the job, they follow the topic lists.
WITH groups AS (
    SELECT content_topics, min(if(date_created < '2024-09-15', 1, 2)) AS added_in_run,
           row_number() OVER (ORDER BY added_in_run, content_topics) AS group_sid
    FROM feed_rows LEFT JOIN feed_datasets USING (dataset_serial)
    WHERE content_topics != '' GROUP BY content_topics
), topics AS (
    SELECT DISTINCT content_topics, member::INT AS topic_id
    FROM (SELECT content_topics, trim(unnest(string_split(content_topics, ',')), ' ') AS member
          FROM groups)
    WHERE regexp_full_match(member, '\d{1,9}')
)
SELECT content_topics, topic_id, added_in_run, group_sid
FROM groups LEFT JOIN topics USING (content_topics)
