SELECT *
FROM sound_rows
