"""Data sources and sinks: tables, text files, folders, object stores and HTTP."""
