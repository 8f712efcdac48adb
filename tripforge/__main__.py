"""Run one job or question from the command line, e.g. with spark-submit:

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/checkpoints --py-files tripforge.zip \\
        tripforge/__main__.py plans.green_job.green_clean_job --data-dir hdfs:///trips/2016-01 \\
        --output hdfs:///reports/green_clean

The first argument names a function ``(spark, data_dir) -> DataFrame`` under
the ``tripforge`` package.  Its result is written as Parquet (or CSV) to
``--output``, or printed when no output is given.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tripforge")
    parser.add_argument("job", help="module.function under tripforge, e.g. plans.yellow_questions.busiest_day")
    parser.add_argument("--data-dir", required=True, help="folder holding the {table}.parquet inputs")
    parser.add_argument("--output", help="where to write the result; printed when omitted")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tripforge.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"tripforge {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.output)
        else:
            writer.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
