"""Jobs that write fetched web pages and downloads to landing folders and tables."""
