"""Column expressions shared by the audience rules and the reports."""
