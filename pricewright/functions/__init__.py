"""Column expressions: each looks at one row at a time, and none runs a job."""
