SELECT *
FROM sound_till_rows
WHERE version = 1
