-- Every slot with its catalog entries.
SELECT t.id AS slot_id, t.department, t.semester, t.section, t.day, t.period_no, t.subject_id,
    coalesce(s.subject_name, t.subject_id) AS subject_name, coalesce(s.type, t.type) AS type,
    s.subject_id IS NOT NULL AS in_catalog
FROM timetable_slots t
LEFT JOIN subjects s ON lower(trim(s.subject_id)) = lower(trim(t.subject_id))
    AND lower(trim(s.semester)) = lower(trim(t.semester)) AND lower(trim(s.department)) = lower(trim(t.department))
