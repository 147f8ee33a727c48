"""Command-line entry for the batch jobs.

    python -m depletion preprocess --extract PATH [--format csv] --out DIR [--cutoff YYYY-MM-DD]
    python -m depletion train --prep DIR --out DIR [--trees 500]
    python -m depletion forecast --extract PATH --model DIR --registry DIR --out DIR [--day YYYY-MM-DD ...]
    python -m depletion ingest --extract PATH --ledger DIR

``preprocess`` and ``forecast`` take ``--holiday`` and ``--window``, once for each
holiday and each trailing window; give both jobs the same ones. ``--extra`` declares
columns of the extract beyond the standard ones. Paths may be on any file system Spark can reach. ``spark.checkpoint.dir``
must be set for the cluster (for example with ``--conf`` on spark-submit);
``--checkpoint`` supplies it only where none is configured, as for a local run.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json


def _session(args):
    from pyspark import SparkConf

    from depletion.session import build_session

    conf = {}
    # The cluster's shared checkpoint folder wins; --checkpoint fills it in
    # only where none is configured, as for a local run.
    if args.checkpoint and not SparkConf().get("spark.checkpoint.dir", None):
        conf["spark.checkpoint.dir"] = args.checkpoint
    return build_session(args.master, "depletion", conf)


def _panel(args):
    """Panel settings with the given options in place of the defaults."""
    from depletion.config import PanelConfig

    given = {
        "cutoff": getattr(args, "cutoff", None),
        "holidays": args.holiday and tuple(args.holiday),
        "windows": args.window and tuple(args.window),
    }
    return PanelConfig(**{k: v for k, v in given.items() if v})


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="depletion", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint", default=None, help="spark.checkpoint.dir when none is configured")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("preprocess", help="extract to training and hold-out tables plus the registry")
    p.add_argument("--extract", required=True)
    p.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    p.add_argument("--out", required=True)
    p.add_argument("--cutoff", type=dt.date.fromisoformat, help="last day of the training period")

    t = sub.add_parser("train", help="cross-validate, fit, evaluate and save the model")
    t.add_argument("--prep", required=True, help="output folder of the preprocess job")
    t.add_argument("--out", required=True)
    t.add_argument("--trees", type=int, default=500)

    f = sub.add_parser("forecast", help="score forecast days and write one folder per day")
    f.add_argument("--extract", required=True)
    f.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    f.add_argument("--model", required=True)
    f.add_argument("--registry", required=True)
    f.add_argument("--out", required=True)
    f.add_argument("--day", action="append", default=None)
    for job in (p, f):
        job.add_argument("--holiday", type=dt.date.fromisoformat, action="append", help="a holiday; may be repeated")
        job.add_argument("--window", type=int, action="append", help="rows of a trailing window; may be repeated")
        job.add_argument("--extra", help="further extract columns as DDL, such as 'promo_price double'")

    i = sub.add_parser("ingest", help="merge extract batches into the maintained panel")
    i.add_argument("--extract", required=True)
    i.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    i.add_argument("--ledger", required=True)

    args = parser.parse_args(argv)
    spark = _session(args)
    from depletion.sources.extract import read_extract

    if args.job == "preprocess":
        from depletion.plans.preprocess import run_preprocess

        row = run_preprocess(spark, read_extract(spark, args.extract, args.format, args.extra), args.out, _panel(args)).first()
        print(json.dumps(row.asDict()))
    elif args.job == "train":
        from depletion.config import ModelConfig
        from depletion.plans.training import run_training

        prep = args.prep.rstrip("/")
        row = run_training(spark, f"{prep}/training", f"{prep}/holdout", args.out, ModelConfig(trees=args.trees)).first()
        print(json.dumps({k: v for k, v in row.asDict().items() if k != "generated_on"}, default=str))
    elif args.job == "forecast":
        from depletion.model.regressor import StockoutModel
        from depletion.plans.preprocess import read_registry, registry_skus
        from depletion.plans.scoring import forecast_batch

        model = StockoutModel.load(spark, args.model)
        override = registry_skus(read_registry(spark, args.registry))
        days = [dt.date.fromisoformat(d) for d in args.day] if args.day else None
        raw = read_extract(spark, args.extract, args.format, args.extra)
        out = forecast_batch(spark, raw, model, override, args.out, days, _panel(args))
        print(json.dumps({"forecast_rows": out.count()}))
    elif args.job == "ingest":
        from depletion.plans.ingest import run_ingest

        ledger = run_ingest(spark, read_extract(spark, args.extract, args.format), args.ledger)
        print(json.dumps({"committed_batches": len(ledger.committed())}))
    spark.stop()


if __name__ == "__main__":
    main()
