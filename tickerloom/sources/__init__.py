"""I/O for input tables, restartable output tables, files, databases and HTTP."""
