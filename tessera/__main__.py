"""Command line: run one of the file-based jobs.

    python -m tessera wordcount <text path> <output folder>
    python -m tessera pagerank <adjacency path> <iterations> <output folder>
    python -m tessera anomaly <bivariate|multivariate> <train> <validation> <labels> <output folder>
    python -m tessera recommend <ratings> <personal ratings> <catalogue> <output folder>

Results are written as parquet (text for word counts) into the output folder, which must not exist.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tessera.plans import files


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tessera")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("wordcount")
    p.add_argument("text")
    p.add_argument("out")
    p = sub.add_parser("pagerank")
    p.add_argument("adjacency")
    p.add_argument("iterations", type=int)
    p.add_argument("out")
    p = sub.add_parser("anomaly")
    p.add_argument("model", choices=["bivariate", "multivariate"])
    p.add_argument("train")
    p.add_argument("validation")
    p.add_argument("labels")
    p.add_argument("out")
    p = sub.add_parser("recommend")
    p.add_argument("ratings")
    p.add_argument("personal")
    p.add_argument("catalog")
    p.add_argument("out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tessera-{args.job}").getOrCreate()
    if args.job == "wordcount":
        files.word_count_files(spark, args.text, args.out)
    elif args.job == "pagerank":
        files.pagerank_files(spark, args.adjacency, args.iterations).write.parquet(args.out)
    elif args.job == "anomaly":
        report: list = []
        files.anomaly_files(spark, args.train, args.validation, args.labels, args.model, report).write.parquet(
            f"{args.out}/outliers")
        print(report[0])
    else:
        report = []
        recs = files.recommender_files(spark, args.ratings, args.personal, args.catalog, f"{args.out}/run", report)
        recs.write.parquet(f"{args.out}/recommendations")
        r = report[0]
        print(f"reg_param {r.chosen_reg_param}: test RMSE {r.test_rmse} ({r.test_scored} of {r.test_total} "
              f"pairs scored), baseline {r.baseline_rmse}, improvement {r.improvement_pct}%")
    spark.stop()


if __name__ == "__main__":
    main()
