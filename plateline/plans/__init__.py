"""Named reports and jobs over a folder of tables, one function per query."""
