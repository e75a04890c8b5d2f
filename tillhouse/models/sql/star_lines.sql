SELECT * EXCLUDE (version)
FROM version_lines
WHERE version = 1
