"""Data sources and sinks: source tables, CSV sheets, stored books and CSV exports."""
