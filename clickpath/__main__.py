"""Command line: run one named job over a folder of input tables.

    python -m clickpath <job> <data_dir> [--master local[8]] [--out DIR] [--show N]

``<job>`` is a function name of one of the ``clickpath.plans`` modules, for
example ``attribute_conversions`` or ``train_and_evaluate``. Tables the job
writes go under ``--out`` (the session's warehouse folder by default).
Training jobs also take ``--paths``, ``--format``, ``--config`` and
``--advertisers``, for example

    python -m clickpath train_and_publish_models /data/ads --paths /in/a,/in/b \\
        --format avro --config 2 --advertisers 17,23
"""

from __future__ import annotations

import argparse
import importlib

from clickpath.session import build_session
from clickpath.sources.storage import OUTPUT_ROOT_CONF

PLAN_MODULES = ("attribution", "logs", "traffic", "metrics", "models", "splits", "training",
                "training_data")


def find_job(name: str):
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"clickpath.plans.{module}")
        job = getattr(mod, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickpath", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--master", default=None)
    parser.add_argument("--out", default=None, help="root folder for the tables jobs write")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    parser.add_argument("--paths", help="training inputs, separated by commas")
    parser.add_argument("--format", dest="fmt", choices=("parquet", "avro"), help="format of the training inputs")
    parser.add_argument("--config", dest="config_id", type=int, help="id of the model config")
    parser.add_argument("--advertisers", type=lambda ids: [int(i) for i in ids.split(",")],
                        help="advertiser ids to train, separated by commas")
    args = parser.parse_args(argv)
    given = {k: getattr(args, k) for k in ("paths", "fmt", "config_id", "advertisers")}
    conf = {OUTPUT_ROOT_CONF: args.out} if args.out else {}
    spark = build_session(args.master, conf=conf)
    result = find_job(args.job)(spark, args.data_dir, **{k: v for k, v in given.items() if v is not None})
    result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
