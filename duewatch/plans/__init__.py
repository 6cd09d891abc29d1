"""Entry points for all jobs and reports, each taking a SparkSession and an input directory.

Jobs also accept an `output` directory. If it is omitted, they perform a dry run in a scratch
directory, and the result is available until the application ends.

Each module has a companion `_sql` module that defines the same results in plain DuckDB SQL, written
for readability rather than scale. The tests validate the Spark code against these reference queries.
"""
