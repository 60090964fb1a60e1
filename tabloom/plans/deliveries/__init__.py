"""Jobs that audit and load delivered CSV files."""
