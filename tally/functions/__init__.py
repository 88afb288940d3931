"""Column expressions shared by the jobs. All are built-in Spark SQL, so they
run inside whole-stage code generation with no Python in the row path."""
