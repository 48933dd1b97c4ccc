-- uses: folded_requests
SELECT * EXCLUDE (first_row_id) FROM folded_requests
