-- Each question's five closest rows of the enclosing statement's `chunks`.
WITH texts AS (
    SELECT text FROM chunks UNION SELECT question FROM transcript_questions
), vectors AS (
    SELECT text, ('0x' || md5(word)[:8])::BIGINT % 1536 AS component,
           count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY text)) AS weight
    FROM (SELECT text, unnest(regexp_extract_all(lower(text), '\pL+')) AS word FROM texts)
    GROUP BY text, component
), cosines AS (
    SELECT q.text AS question, c.text, sum(q.weight * c.weight) AS cosine
    FROM vectors q JOIN vectors c USING (component)
    WHERE q.text IN (SELECT question FROM transcript_questions)
    GROUP BY ALL
)
SELECT question_id,
       row_number() OVER (
           PARTITION BY question_id
           ORDER BY round(coalesce(cosine, 0), 9) DESC, recording_id, chunk_no
       )::INT AS rank,
       recording_id, chunk_no, meeting, date, text, coalesce(cosine, 0) AS score
FROM transcript_questions
JOIN chunks ON regexp_matches(question, '\pL') AND regexp_matches(text, '\pL')
LEFT JOIN cosines USING (question, text)
QUALIFY rank <= 5
