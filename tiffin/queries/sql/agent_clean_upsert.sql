SELECT * EXCLUDE (rating_text) FROM current_agent
