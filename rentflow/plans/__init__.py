"""Plans: whole queries and jobs over a feed root, ready to run on a session."""
