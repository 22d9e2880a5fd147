"""Storage for job output: catalog tables, named files and shared scratch space."""
