"""Jobs that can be run by name. Each reads its tables, applies operators and stores results.

A job is a function that takes a Spark session and a data directory and returns a DataFrame. Jobs
that write also take ``output_dir``, which defaults to a new directory in shared storage. Jobs that
use the target table take ``database``; if it is omitted, the table lives in the output directory.
"""
