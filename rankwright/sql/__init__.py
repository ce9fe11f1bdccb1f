"""SQL statements of job results, one file per job."""
