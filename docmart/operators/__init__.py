"""DataFrame -> DataFrame operators: de-duplication, keyed changes, checks, marts and reports."""
