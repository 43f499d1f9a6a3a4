"""End-to-end jobs that run on a directory of input tables.

Every job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write tables or models also
take an `output` directory, which defaults to a new one under the cluster's shared directory.
A `model` is either a name in the `net_weights` table or a directory where a job saved a network.

In this package, a digit is *well-formed* if it has 28x28 non-null pixels in 0..255, and *usable*
if it also has a label in 0..9. A photo is *readable* if its file is a complete PNG.

Modules ending in `_sql` hold DuckDB reference queries defining the matching jobs' expected output.
"""
