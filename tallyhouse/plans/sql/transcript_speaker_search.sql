WITH turns AS (
    SELECT recording_id, coalesce(nullif(meeting_title, ''), title, 'Untitled') AS meeting,
           created_at AS date, unnest(transcript) AS turn,
           generate_subscripts(transcript, 1) AS place
    FROM {{judged_listings}}
    WHERE outcome = 'new'
), passages AS (
    SELECT speaker, recording_id, passage_no, meeting, date,
           string_agg(turn.text, E'\n' ORDER BY place) AS text
    FROM (
        SELECT *, turn.speaker.display_name AS speaker,
               ((row_number() OVER own + 14) // 15)::INT AS passage_no
        FROM turns
        WINDOW own AS (PARTITION BY recording_id, turn.speaker.display_name ORDER BY place)
    )
    GROUP BY ALL
), texts AS (
    SELECT text FROM passages UNION SELECT question FROM transcript_questions
), vectors AS (
    SELECT text, ('0x' || md5(word)[:8])::BIGINT % 1024 AS component,
           count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY text)) AS weight
    FROM (SELECT text, unnest(regexp_extract_all(lower(text), '\pL+')) AS word FROM texts)
    GROUP BY text, component
), cosines AS (
    SELECT question_id, p.text, sum(q.weight * p.weight) AS score
    FROM transcript_questions
    JOIN vectors q ON q.text = question JOIN vectors p USING (component)
    GROUP BY ALL
), best AS (
    SELECT * FROM cosines JOIN passages USING (text)
    QUALIFY row_number() OVER (
        PARTITION BY question_id, speaker ORDER BY round(score, 9) DESC, recording_id, passage_no
    ) = 1
)
SELECT question_id,
       row_number() OVER (PARTITION BY question_id ORDER BY round(score, 9) DESC, speaker)::INT
           AS rank,
       speaker, recording_id, passage_no, meeting, date, text, score
FROM best
QUALIFY rank <= 5
