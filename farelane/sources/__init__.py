"""Where data comes from and where tables are kept."""
