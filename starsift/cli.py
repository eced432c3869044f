"""The command line: one subcommand per job.

The exit status is 0 for a complete run, 1 if a job failed, and 3 if it set files aside.
"""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starsift import queries, schemas
from starsift.errors import JobError
from starsift.locations import Locations
from starsift.operators.dictionary import Dictionary
from starsift.operators.scoring import answer_requests
from starsift.plans.ingest import ingest
from starsift.plans.load import load, publish, read_unloaded_records
from starsift.plans.maintenance import backfill, rescore_table
from starsift.plans.refresh import refresh
from starsift.plans.score import score_requests
from starsift.plans.train import retrain_if_due, train
from starsift.plans.transform import COUNTS, transform
from starsift.session import get_session
from starsift.sources.batch_sink import create_folder_sink
from starsift.sources.lookups import Lookups, read_stop_words
from starsift.sources.models import ModelStore
from starsift.sources.review_table import ReviewTable
from starsift.streaming.ingest import start_ingest
from starsift.streaming.live import start_learning, start_live_scoring
from starsift.streaming.runner import Progress

log = logging.getLogger(__name__)

COMPLETE, FAILED, INCOMPLETE = 0, 1, 3


class Commands:
    """The subcommands. One that returns False ran to its end but left files behind."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    def ingest(self) -> bool:
        """Transform and archive new exports; with --upload, load them into the table too."""
        report = ingest(self.spark, self._locations, self._lookups, self.options.upload)
        report.files.select("file_name", "outcome", *COUNTS).show(truncate=False)
        return report.complete

    def transform(self) -> bool:
        """Write a processed file for every export, and neither load nor archive anything."""
        files, totals = transform(self.spark, self._locations, self._lookups).files
        files.select("file_name", "status", *COUNTS).show(truncate=False)
        return not totals["rejected"]

    def load(self) -> bool:
        """Load the processed files that no marker lists into the table."""
        return load(
            read_unloaded_records(self.spark, self._locations), self._locations
        ).complete

    def publish(self) -> bool:
        """Write the processed files that no marker lists as JSON batches for another database."""
        sink = create_folder_sink(self.spark, self.options.output)
        records = read_unloaded_records(self.spark, self._locations)
        return publish(records, sink, self._locations)[0].complete

    def train(self) -> None:
        """Tune, evaluate and save a model."""

        def start() -> None:
            stop_words = Dictionary(
                read_stop_words(self.spark, self.options.stop_words)
            )
            train(self.spark, self._locations, stop_words, self.options.limit)

        if self.options.if_due:
            retrain_if_due(self.spark, self._locations, start)
        else:
            start()

    def score(self) -> None:
        """Answer the requests in a Parquet table with the current model."""
        requests = self._read(self.options.requests, schemas.SCORE_REQUEST_SCHEMA)
        score_requests(requests, self._locations.models, self.options.output)

    def classify(self) -> None:
        """Print the current model's verdict on the given texts, or on the lines of stdin."""
        texts = self.options.texts or sys.stdin.read().splitlines()
        schema = {"request_id": "bigint", "request_text": "string"}
        requests = schemas.create_local_df(self.spark, schema, list(enumerate(texts)))
        model = ModelStore(self.spark, self._locations.models).current()
        answers = answer_requests(requests, model)
        for text, answer in zip(texts, sorted(answers.collect())):
            verdict = (
                f"{answer.sentiment}\t{answer.confidence:.2f}"
                if answer.sentiment
                else "-\t-"
            )
            print(f"{verdict}\t{text}")

    def refresh(self) -> bool:
        """Ingest with upload, train if rows were loaded, then answer the requests."""
        requests = self._read(self.options.requests, schemas.SCORE_REQUEST_SCHEMA)
        report = refresh(requests, self._locations, self._lookups, self.options.output)
        return report.ingested.complete

    def watch(self) -> None:
        """Ingest exports as they land; with --retrain, train after each load."""
        start = start_learning if self.options.retrain else start_ingest
        start(
            self.spark, self._locations, self._lookups, self._progress
        ).awaitTermination()

    def serve(self) -> None:
        """Answer requests as their Parquet files arrive, always with the newest model."""
        reader = self.spark.readStream.schema(
            schemas.to_ddl(schemas.SCORE_REQUEST_SCHEMA)
        )
        requests = reader.parquet(self.options.requests)
        output = self.options.output
        start_live_scoring(
            requests, self._locations, output, self._progress
        ).awaitTermination()

    def backfill(self) -> None:
        """Rebuild the table from a Parquet table of raw records."""
        records = self._read(self.options.records, schemas.RAW_REVIEW_SCHEMA)
        backfill(records, self._locations, self._lookups)

    def rescore(self) -> None:
        """Recompute the polarity and labels of the whole table with the given lexicon."""
        rescore_table(self.spark, self._locations, self._lookups)

    def compact(self) -> None:
        """Gather the table in one folder, and print the folders that may then be deleted."""
        for location in ReviewTable(self.spark, self._locations.table).compact():
            print(location)

    def query(self) -> None:
        """Run a named job or report on a snapshot, and show or write its result."""
        result = queries.discover_queries()[self.options.name](
            self.spark, self.options.snapshot
        )
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show()

    @cached_property
    def _locations(self) -> Locations:
        given = {
            field.name: getattr(self.options, field.name) for field in fields(Locations)
        }
        return Locations.under(
            self.options.root, **{name: at for name, at in given.items() if at}
        )

    @cached_property
    def _lookups(self) -> Lookups:
        options = self.options
        tables = options.countries, options.lexicon, options.stop_words
        return Lookups.load(self.spark, *tables, options.full_rules)

    @property
    def _progress(self) -> Progress:
        checkpoint = f"{self._locations.journal}/{self.options.command}-checkpoint"
        return Progress(checkpoint, self.options.every)

    def _read(self, location: str, schema: schemas.Schema) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(schema)).parquet(location)


def build_parser() -> argparse.ArgumentParser:
    """The parser for all subcommands."""
    deployment = argparse.ArgumentParser(add_help=False)
    deployment.add_argument(
        "root", help="the folder that holds the deployment's locations"
    )
    for field in fields(Locations):
        deployment.add_argument(f"--{field.name}", help=f"instead of ROOT/{field.name}")
    for lookup in ("countries", "lexicon", "stop-words"):
        deployment.add_argument(
            f"--{lookup}", help="a Parquet table or text file, for the default"
        )
    deployment.add_argument(
        "--full-rules", action="store_true", help="score idioms and special phrases too"
    )

    parser = argparse.ArgumentParser(prog="starsift", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit doesn't set it"
    )
    subcommands = parser.add_subparsers(dest="command", required=True)

    def add(command: Callable, *positionals: str) -> argparse.ArgumentParser:
        parents = [] if command is Commands.query else [deployment]
        added = subcommands.add_parser(
            command.__name__, parents=parents, help=command.__doc__
        )
        added.set_defaults(run=command)
        for name in positionals:
            added.add_argument(name)
        return added

    for plain in (
        Commands.transform,
        Commands.load,
        Commands.rescore,
        Commands.compact,
    ):
        add(plain)
    add(Commands.ingest).add_argument(
        "--upload", action="store_true", help="off by default"
    )
    add(Commands.publish, "output")
    add(Commands.backfill, "records")
    add(Commands.score, "requests", "output")
    add(Commands.refresh, "requests", "output")
    add(Commands.classify).add_argument("texts", nargs="*")

    training = add(Commands.train)
    training.add_argument(
        "--limit", type=int, help="use only this many reviews; by default, all"
    )
    training.add_argument(
        "--if-due", action="store_true", help="only if a load awaits training"
    )

    watching = add(Commands.watch)
    serving = add(Commands.serve, "requests", "output")
    watching.add_argument("--retrain", action="store_true")
    for stream in (watching, serving):
        stream.add_argument(
            "--every", help="such as '1 hour'; by default, run until done"
        )

    querying = add(Commands.query)
    querying.add_argument(
        "name", choices=sorted(queries.discover_queries()), metavar="name"
    )
    querying.add_argument("snapshot")
    querying.add_argument("--output", help="write the result here as Parquet")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    try:
        complete = options.run(Commands(get_session(options.master), options))
    except JobError as error:
        log.error("%s", error)
        return FAILED
    return INCOMPLETE if complete is False else COMPLETE
