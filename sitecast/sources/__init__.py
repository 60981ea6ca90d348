"""Data sources and sinks: tables, CSV, file directories, the portal and shared scratch storage."""
