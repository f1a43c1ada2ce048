"""Column expressions shared by the operators: calendar, arithmetic and validation rules."""
