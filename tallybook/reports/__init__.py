"""Read-only analyses of the stored tables, for bookkeeping and audit."""
