"""Reading and writing the tables the jobs consume and produce."""
