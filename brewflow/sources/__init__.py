"""Data sources and sinks: CSV files, tables and topics."""
