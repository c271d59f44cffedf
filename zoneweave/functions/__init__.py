"""Column expressions: text cleanup, number and date parsing, lot keys and geometry."""
