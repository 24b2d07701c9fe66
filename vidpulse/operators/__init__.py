"""DataFrame -> DataFrame operators; usable in batch jobs and in streaming queries."""
