"""DataFrame -> DataFrame building blocks of the loads and the report."""
