"""DataFrame -> DataFrame operators of the report jobs."""
