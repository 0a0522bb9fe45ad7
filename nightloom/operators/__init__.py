"""Generic DataFrame-to-DataFrame operators, independent of any specific feed or table."""
