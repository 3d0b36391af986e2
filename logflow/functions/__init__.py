"""Column expressions shared by the operators: JSON fields, JSON text and base64."""
