"""Jobs that move data between formats."""
