-- What one extract publishes.
SELECT * FROM current_listing WHERE created_seconds > mark
