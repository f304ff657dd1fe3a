"""Command-line entry points.

    python -m ledgerflow.cli feature-job --input DIR [DIR ...] --output DIR [--dedup]
    python -m ledgerflow.cli stream-metrics --landing DIR --output DIR [--finish]
    python -m ledgerflow.cli event-closed-windows --landing DIR --load-runs DIR --output DIR
    python -m ledgerflow.cli generate-transactions --rows N --output DIR [--seed 42] [--chunk-rows 1000000]

``--master`` picks the Spark master when the command is not launched by
``spark-submit``.  Every command exits non-zero when its job fails.
"""

from __future__ import annotations

import argparse
import logging
import time

from ledgerflow.session import build_session

log = logging.getLogger("ledgerflow")


def _feature_job(spark, args) -> None:
    from ledgerflow.plans.feature_job import run_feature_job

    out = run_feature_job(spark, args.input, args.output, dedup=args.dedup)
    log.info("features written to %s, summary to %s", out.features_path, out.summary_path)


def _stream_metrics(spark, args) -> None:
    from ledgerflow.plans.streams import metrics_job

    job = metrics_job(spark, args.landing, args.output, glob=args.glob,
                      max_files_per_trigger=args.max_files_per_trigger, state_partitions=args.state_partitions)
    job.run_available()
    if args.finish:
        job.finish_input()


def _event_closed(spark, args) -> None:
    from ledgerflow.plans.streams import event_closed_job

    job = event_closed_job(spark, args.landing, args.load_runs, args.output, glob=args.glob,
                           max_files_per_trigger=args.max_files_per_trigger, state_partitions=args.state_partitions)
    job.run_available()
    if args.finish:
        job.finish_input()


def _generate(spark, args) -> None:
    from ledgerflow.sources.synthetic import generate_transactions

    df = generate_transactions(spark, args.rows, seed=args.seed, chunk_rows=args.chunk_rows)
    df.write.mode("overwrite").option("maxRecordsPerFile", args.chunk_rows).parquet(args.output)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerflow")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("feature-job", help="per-transaction features and the category summary")
    p.add_argument("--input", nargs="+", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--dedup", action="store_true", help="drop repeated transaction rows first")
    p.set_defaults(run=_feature_job)

    for name, fn, help_text in (("stream-metrics", _stream_metrics, "five-second window metrics of landed lines"),
                                ("event-closed-windows", _event_closed, "the consumer's drifting windows per run")):
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--landing", required=True, help="folder the line files land in")
        p.add_argument("--output", required=True, help="job folder: sinks and checkpoints")
        p.add_argument("--glob", default=None, help="only stream files matching this name pattern")
        p.add_argument("--max-files-per-trigger", type=int, default=None)
        p.add_argument("--state-partitions", type=int, default=None,
                       help="shuffle partitions of each micro-batch (default: one per core)")
        p.add_argument("--finish", action="store_true", help="input has ended: write the last windows")
        if name == "event-closed-windows":
            p.add_argument("--load-runs", required=True, help="folder holding load_runs.parquet")
        p.set_defaults(run=fn)

    p = sub.add_parser("generate-transactions", help="seeded synthetic transactions")
    p.add_argument("--rows", type=int, default=10_000_000)
    p.add_argument("--output", required=True)
    p.add_argument("--seed", type=int, default=42)
    p.add_argument("--chunk-rows", type=int, default=1_000_000)
    p.set_defaults(run=_generate)

    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = build_session(f"ledgerflow-{args.command}", master=args.master)
    started = time.perf_counter()
    args.run(spark, args)
    log.info("%s finished in %.2f s", args.command, time.perf_counter() - started)


if __name__ == "__main__":
    main()
