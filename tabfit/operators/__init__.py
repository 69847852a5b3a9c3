"""Generic DataFrame operators, independent of any specific table, path or job."""
