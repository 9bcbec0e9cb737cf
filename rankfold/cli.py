"""Command line of the end-to-end jobs, for ``spark-submit`` or ``python -m rankfold.cli``.

    rankfold.cli als LINES      parse rating lines, fit ALS, report training error
    rankfold.cli sgd DATA_DIR   split, random baseline, SGD with loss history, held-out error
    rankfold.cli study LINES    profile, ALS and SGD errors of one file of rating lines

LINES is a text file (or folder of them) of ``UserID::ItemID::Rating::Timestamp``
lines, or a ``.parquet`` table with a ``value`` column. DATA_DIR holds
``ratings.parquet``. The jobs write their tables (typed ratings, quarantine,
factor tables, loss history, held-out predictions) under ``--out``, by default a
fresh folder under the session's shared checkpoint folder, and print the
one-row summary.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from rankfold.plans.gradient import SGD_EPOCHS, SGD_RANK, SGD_REG, SGD_STEP, train_and_evaluate
from rankfold.plans.study import study_rating_file
from rankfold.plans.training import ALS_ITERATIONS, ALS_RANK, ALS_REG, evaluate_als_on_lines


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rankfold", description="Collaborative-filtering jobs on Spark.")
    jobs = parser.add_subparsers(dest="job", required=True)
    als = jobs.add_parser("als", help="fit ALS on rating lines")
    als.add_argument("path", metavar="LINES")
    als.add_argument("--rank", type=int, default=ALS_RANK)
    als.add_argument("--iterations", type=int, default=ALS_ITERATIONS)
    als.add_argument("--reg", type=float, default=ALS_REG, help="penalty per rating")
    for name, path, text in (("sgd", "DATA_DIR", "train by SGD on a ratings table"), ("study", "LINES", "profile and both trainers")):
        job = jobs.add_parser(name, help=text)
        job.add_argument("path", metavar=path)
        job.add_argument("--rank", type=int, default=SGD_RANK)
        job.add_argument("--epochs", type=int, default=SGD_EPOCHS)
        job.add_argument("--step", type=float, default=SGD_STEP)
        job.add_argument("--reg", type=float, default=SGD_REG, help="penalty of the SGD updates")
    for job in jobs.choices.values():
        job.add_argument("--out", dest="out_dir", help="output folder (default: under spark.checkpoint.dir)")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = vars(_parser().parse_args(argv))
    name, path = args.pop("job"), args.pop("path")
    job = {"als": evaluate_als_on_lines, "sgd": train_and_evaluate, "study": study_rating_file}[name]
    spark = SparkSession.builder.appName(f"rankfold-{name}").getOrCreate()
    job(spark, path, **args).show(truncate=False)


if __name__ == "__main__":
    main()
