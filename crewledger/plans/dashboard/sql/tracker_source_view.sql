-- uses: tracker_view
SELECT * FROM tracker_view
