"""The ten bronze, silver and gold tables, with their refresh jobs and data quality checks."""
