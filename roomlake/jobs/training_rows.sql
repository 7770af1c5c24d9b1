-- uses: dated_training_rows
SELECT * EXCLUDE (ds) FROM dated_training_rows
