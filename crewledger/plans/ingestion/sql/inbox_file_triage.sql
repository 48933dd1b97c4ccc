-- uses: export_verdicts
SELECT * FROM export_verdicts
