"""Column expressions shared by the reports: dates, ages, bands, numbers, geometry."""
