"""Command line.

    python -m roadpulse <report> <data_folder> [--out FOLDER] [--show N]
    python -m roadpulse traffic-report --stats PATH --raw PATH --out FOLDER
        [--lo-s 200 --hi-s 500 --lo-t TIME --hi-t TIME]

    python -m roadpulse ingest --records PATH --out FOLDER [--batch-id N]
    python -m roadpulse stream --source FOLDER --out FOLDER [--trigger "2 seconds"]

The first form runs any catalog report over a folder of stored tables and
shows or writes it. ``traffic-report`` writes the three-question report from
the two stored tables and says which questions have no rows in range.
``ingest`` stores one batch of captured records (epoch, raw table, link
statistics, quarantine); ``stream`` runs the same ingest continuously over a
landing folder (or a Kafka topic with ``--kafka-servers`` and ``--topic``),
checkpointed below ``--out``, until stopped.
"""

from __future__ import annotations

import argparse
import sys

from roadpulse.catalog import REPORTS
from roadpulse.session import build_session

QUESTIONS = {
    "least_occupied": "least-occupied links",
    "fastest": "fastest links",
    "longest_route": "longest routes",
}


def traffic_report(argv: list[str]) -> None:
    from roadpulse.plans import questions

    parser = argparse.ArgumentParser(prog="roadpulse traffic-report")
    parser.add_argument("--stats", required=True, help="stored link statistics (Parquet)")
    parser.add_argument("--raw", required=True, help="stored raw telemetry (Parquet)")
    parser.add_argument("--out", required=True, help="folder for the report table")
    parser.add_argument("--lo-s", type=int, default=questions.DEFAULT_LO_S)
    parser.add_argument("--hi-s", type=int, default=questions.DEFAULT_HI_S)
    parser.add_argument("--lo-t", help="first stored time, e.g. '2025-03-04 10:30:00' (default: open)")
    parser.add_argument("--hi-t", help="last stored time (default: open)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    counts = questions.run_traffic_report(
        spark, args.stats, args.raw, args.out, args.lo_s, args.hi_s, args.lo_t, args.hi_t
    )
    for key, label in QUESTIONS.items():
        if counts[key] == 0:
            print(f"No {label} in range.")
        else:
            print(f"{label}: {counts[key]} row(s), ties included.")


def ingest(argv: list[str]) -> None:
    from roadpulse import schemas
    from roadpulse.plans.ingest import run_ingest

    parser = argparse.ArgumentParser(prog="roadpulse ingest")
    parser.add_argument("--records", required=True, help="captured topic records (Parquet)")
    parser.add_argument("--out", required=True, help="folder for epoch, raw, link_stats and quarantine")
    parser.add_argument("--batch-id", type=int, default=0)
    parser.add_argument("--zone", help="re-express stored times in this zone (default: none)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    records = spark.read.schema(schemas.FEED_RECORDS).parquet(args.records)
    for outcome, n in run_ingest(spark, records, args.out, args.batch_id, args.zone).items():
        print(f"{outcome}: {n}")


def stream(argv: list[str]) -> None:
    from roadpulse.streaming.feed_stream import DEFAULT_TRIGGER, outputs_for, read_feed_stream, start_ingest

    parser = argparse.ArgumentParser(prog="roadpulse stream")
    parser.add_argument("--source", help="landing folder of captured records (Parquet files)")
    parser.add_argument("--kafka-servers", help="Kafka bootstrap servers, instead of --source")
    parser.add_argument("--topic", default="vehicle_positions")
    parser.add_argument("--out", required=True, help="folder for outputs, epoch and checkpoint")
    parser.add_argument("--trigger", default=DEFAULT_TRIGGER)
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.kafka_servers:
        src = read_feed_stream(spark, "", "kafka", **{"kafka.bootstrap.servers": args.kafka_servers, "subscribe": args.topic})
    else:
        src = read_feed_stream(spark, args.source)
    query = start_ingest(src, args.out, outputs_for(["raw", "link_stats"]), f"{args.out.rstrip('/')}/_checkpoint", args.trigger)
    query.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    commands = {"traffic-report": traffic_report, "ingest": ingest, "stream": stream}
    if argv and argv[0] in commands:
        commands[argv[0]](argv[1:])
        return
    parser = argparse.ArgumentParser(prog="roadpulse", description="Run one report over a data folder.")
    parser.add_argument("report", choices=sorted(REPORTS))
    parser.add_argument("data", help="folder holding the stored tables")
    parser.add_argument("--out", help="write the report as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    df = REPORTS[args.report](spark, args.data)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
