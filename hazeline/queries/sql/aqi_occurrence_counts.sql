-- uses: index_groups
SELECT * EXCLUDE (date, devices), devices AS occurrence_count FROM index_groups
