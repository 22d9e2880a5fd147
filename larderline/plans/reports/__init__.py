"""Search and analysis over the pages of grocery industry reports."""
