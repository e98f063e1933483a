"""Jobs that build the fact tables and business reports."""
