-- uses: entity_file_verdicts
SELECT * FROM entity_file_verdicts
