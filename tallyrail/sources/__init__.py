"""I/O for raw tables, text files, stored results and the shared scratch directory."""
