SELECT question_id, question, count(rank)::INT AS hits,
       string_agg('[' || meeting || ' - ' || date || E']\n' || text, E'\n\n---\n\n' ORDER BY rank)
           AS context
FROM transcript_questions LEFT JOIN {{transcript_search}} USING (question_id)
GROUP BY ALL
