"""Column expressions shared by the operators: flag classes, session keys, hashing."""
