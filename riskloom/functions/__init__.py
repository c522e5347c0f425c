"""Row-level business rules, as Spark SQL expressions shared by batch and streaming jobs."""
