"""ETL jobs that move data between storage locations."""
