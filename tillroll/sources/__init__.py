"""Reading and writing: source tables, the partitioned lake and file helpers."""
