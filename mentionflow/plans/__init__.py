"""End-to-end jobs. Each job function takes a session and the folder holding
the feed's tables, and returns its result as a DataFrame."""
