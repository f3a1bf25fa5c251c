"""Column expressions shared by the operators: JSON, time, URL, text and signature helpers."""
