-- One stored click per event id (copies are identical).
SELECT DISTINCT * FROM click_events
