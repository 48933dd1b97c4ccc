-- uses: change_file_verdicts
SELECT * FROM change_file_verdicts
