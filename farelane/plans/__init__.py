"""The warehouse's table builders and reports, as DataFrame plans."""
