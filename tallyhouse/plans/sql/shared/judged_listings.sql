-- Meeting listings with what a sync does with each.
SELECT *, CASE
    WHEN fetch_id > min(fetch_id) FILTER (defect IS NULL) OVER (PARTITION BY recording_id)
    THEN 'skipped' ELSE coalesce(defect, 'new') END AS outcome
FROM (
    SELECT *, CASE
        WHEN coalesce(len(transcript), 0) = 0 THEN 'empty'
        WHEN len([t FOR t IN transcript
                  IF t.speaker.display_name IS NULL OR t.text IS NULL OR t.timestamp IS NULL]) > 0
        THEN 'error' END AS defect
    FROM meetings
)
