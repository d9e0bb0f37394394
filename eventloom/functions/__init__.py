"""Column expressions shared by operators: event time, strict JSON and record shapes."""
