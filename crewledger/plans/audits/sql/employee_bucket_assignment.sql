-- uses: employees
SELECT
    employee_id,
    position_index,
    numbered.position_id,
    printf('SEAT-%04d', position_index + 1) AS position_label,
    ['A', 'A', 'A', 'B', 'C'][('0x' || md5(employee_id || ':wave')[:15])::BIGINT % 5 + 1] AS wave
FROM (
    SELECT employee_id, ('0x' || md5(employee_id || ':position')[:15])::BIGINT
        % (SELECT nullif(count(*), 0) FROM positions) AS position_index
    FROM employees
)
JOIN (SELECT position_id, row_number() OVER (ORDER BY position_id) - 1 AS position_index FROM positions) numbered
    USING (position_index)
