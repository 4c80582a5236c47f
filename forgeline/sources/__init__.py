"""Readers and writers: raw landing rows, warehouse tables, reports, JDBC."""
