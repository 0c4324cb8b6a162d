"""Column expressions shared by the operators: time, labels, formats, stages."""
