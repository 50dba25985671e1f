"""Jobs: operators composed over the input tables, one function per report or table."""
