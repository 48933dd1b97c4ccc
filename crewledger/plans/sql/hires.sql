-- The complete, distinct full-time hires of the roster.
-- uses: roster
SELECT DISTINCT employee_id, position_id, hire_date
FROM roster
WHERE employee_type = 'FULL-TIME' AND employee_id IS NOT NULL AND position_id IS NOT NULL AND hire_date IS NOT NULL
