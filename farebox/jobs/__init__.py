"""Load jobs: one month into a table, trips and zones, month-partitioned growth, load audits."""
