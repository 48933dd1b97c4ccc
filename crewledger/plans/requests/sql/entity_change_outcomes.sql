-- uses: entity_changes, entity_replay
SELECT entity_type, entity_id, c.effective_date, c.operation, outcome, line_count
FROM entity_changes c JOIN entity_replay USING (entity_type, entity_id, step)
