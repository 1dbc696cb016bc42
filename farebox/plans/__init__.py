"""Named questions and reports over trip tables, each with a runner over a folder of tables."""
