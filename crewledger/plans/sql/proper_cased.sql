-- Every typed name and title beside its proper case.
SELECT raw, coalesce(array_to_string(list_transform(
    regexp_extract_all(trim(raw, ' '), '[A-Za-z0-9]+|[^A-Za-z0-9]+'),
    lambda run: if(regexp_matches(run, '[A-Za-z0-9]'), upper(run[1]) || lower(run[2:]), run)
), ''), '') AS proper
FROM (
    SELECT unnest([employee_name, position_title]) AS raw FROM erp_roster
    UNION SELECT unnest([employee_name, position_title]) FROM erp_roster_archive
    UNION SELECT unnest([empname, postitle]) FROM hr_allocations
    UNION SELECT contractor_name FROM contractor_tracking
)
WHERE raw IS NOT NULL
