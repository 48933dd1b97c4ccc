-- uses: roster_positions, employees, hires
SELECT 'erp_roster' AS table_name, 'bronze' AS layer, count(*) AS row_count FROM erp_roster
UNION ALL SELECT 'hr_allocations', 'bronze', count(*) FROM hr_allocations
UNION ALL SELECT 'contractor_tracking', 'bronze', count(*) FROM contractor_tracking
UNION ALL SELECT 'stg_erp_roster', 'silver', count(DISTINCT row_id) FROM erp_roster
UNION ALL SELECT 'stg_hr_allocations', 'silver', count(DISTINCT row_id) FROM hr_allocations
UNION ALL SELECT 'stg_contractor_tracking', 'silver', count(DISTINCT row_id) FROM contractor_tracking
UNION ALL SELECT 'dim_date', 'gold', DATE '2035-01-01' - DATE '2020-01-01'
UNION ALL SELECT 'dim_position', 'gold', count(*) FROM roster_positions
UNION ALL SELECT 'dim_employee', 'gold', count(*) FROM employees
UNION ALL SELECT 'bridge_position_occupancy', 'gold', count(DISTINCT row_id) FROM hr_allocations
UNION ALL SELECT 'fact_position_occupancy_event', 'gold', count(*) FROM hires
