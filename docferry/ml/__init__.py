"""Training, scoring and evaluating a random-forest classifier on tables or documents."""
