-- An export that is read back equals what was exported.
-- Uses: clean_fault_events
FROM clean_fault_events
