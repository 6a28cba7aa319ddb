"""Jobs and reports, grouped by subject area.

Each takes the Spark session and the warehouse location as its first arguments and returns a DataFrame.
Jobs that write output accept a `target`, which defaults to a new path in the cluster's shared directory.

A `<name>.sql` file next to a job defines its expected result in DuckDB SQL, independently of the Spark
code. The tests compare the two (see `offerloom.statements`).
"""
