-- uses: employees
SELECT employee_id, (('0x' || md5(employee_id)[:15])::BIGINT % 100)::INTEGER AS bucket, employee_type, department_id
FROM employees
WHERE bucket < 15
