"""End-to-end jobs, from reading a source to committing the result. The CLI calls these."""
