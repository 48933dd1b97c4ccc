-- uses: requests
SELECT
    date_trunc('month', request_date)::DATE AS month,
    change_type,
    count(*) AS requests,
    count(*) FILTER (effective_date < request_date) AS backdated,
    list_sort(list(effective_date - request_date))[(count(*) + 1) // 2]::INTEGER AS median_lead_days,
    avg(first_approved_at::DATE - first_inserted_at::DATE) AS mean_wait_days
FROM requests
WHERE request_date IS NOT NULL AND effective_date IS NOT NULL
GROUP BY ALL
