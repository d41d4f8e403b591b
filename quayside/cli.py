"""Keep a table up to date from arriving CSV files, and audit what was loaded."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit

from quayside.feed import ORDERS, Feed
from quayside.loading.folders import FolderLoader
from quayside.loading.lifecycle import set_up, tear_down
from quayside.loading.loader import Loader
from quayside.loading.upkeep import compact
from quayside.operators import audit
from quayside.plans.common import ORDER_TABLE
from quayside.plans.registry import discover_jobs
from quayside.session import build_session
from quayside.sources.inputs import SCHEMAS
from quayside.storage.buckets import ROWS_PER_BUCKET
from quayside.storage.dataset import Dataset
from quayside.storage.declarations import (
    create_declared_tables,
    list_columns,
    read_field_list,
)
from quayside.storage.folders import Folder
from quayside.storage.staging import list_staging_folders
from quayside.streaming.loading import (
    start_loading,
    start_notified_loading,
    start_watching,
)

MODES = {
    "upsert": Loader.upsert,
    "append": Loader.append,
    "tolerant": Loader.upsert_valid_lines,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    args.command(args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="quayside", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        name = command.__name__.lstrip("_")
        text = command.__doc__
        added = commands.add_parser(
            name, help=text, description=text, parents=list(parents)
        )
        added.set_defaults(command=command)
        return added

    named = ArgumentParser(add_help=False)
    named.add_argument("dataset", help="the dataset's name in the catalog")
    named.add_argument("path", help="the folder in which the dataset is stored")
    stored = ArgumentParser(add_help=False, parents=[named])
    stored.add_argument("--table", default=ORDER_TABLE)
    stored.add_argument(
        "--key", nargs="+", help="the columns to match on; by default the table's"
    )
    landing = ArgumentParser(add_help=False)
    landing.add_argument("folder", help="the landing folder")
    landing.add_argument(
        "--address", help="what to put before a file's path in source_file"
    )
    events = ArgumentParser(add_help=False)
    events.add_argument("arrivals", help="a Parquet table of delivery events")
    events.add_argument("lines", help="a Parquet table with the text of the uploads")
    service = ArgumentParser(add_help=False)
    service.add_argument(
        "--every", type=lambda text: f"{int(text)} seconds", metavar="SECONDS"
    )
    report = ArgumentParser(add_help=False)
    report.add_argument(
        "--limit", type=int, metavar="ROWS", help="by default, all rows"
    )
    report.add_argument("--output", help="a new folder for the result, as Parquet")

    setup = add(_setup, stored, report)
    setup.add_argument("--fields", help="a JSON field list; by default, orders")
    setup.add_argument("--description", help="of the dataset")
    setup.add_argument("--table-description")
    add(_load, stored, landing)
    watch = add(_watch, stored, landing, service)
    watch.add_argument(
        "--write-once", action="store_true", help="never load a name again"
    )
    listen = add(_listen, stored, landing, service)
    listen.add_argument("notices", help="a Parquet table of raw storage events")
    listen.add_argument("bucket", help="the bucket whose objects are in the folder")
    add(_ingest, stored, events).add_argument("--mode", choices=MODES, default="upsert")
    add(_follow, stored, events, service)
    add(_audit, stored, report).add_argument(
        "--ids", nargs="+", help="orders to look up"
    )
    add(_sql, named, report).add_argument("query")
    add(_compact, stored).add_argument("--file-rows", type=int, default=ROWS_PER_BUCKET)
    add(_leftovers, named)
    add(_drop, named)
    add(_jobs)
    run = add(_run, report)
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("inputs", help="the folder of the input tables")
    return parser


def _setup(args: Namespace) -> None:
    """Create the dataset and an empty table, unless they exist."""
    place = (build_session(), args.dataset, args.path)
    if args.fields:
        dataset = Dataset.open(*place, args.description)
        fields = read_field_list(dataset.spark, args.fields, args.table)
        if create_declared_tables(
            dataset, fields, args.key or (), args.table_description
        ):
            raise SystemExit(f"{args.fields} is not a sound field list")
    else:
        dataset = set_up(
            *place, args.table, ORDERS, args.description, args.table_description
        )
    _write_or_print(list_columns(dataset, [args.table]), args)


def _load(args: Namespace) -> None:
    """Upsert one CSV file, or all that are in a folder."""
    loader = _build_loader(args)
    given = Folder(loader.dataset.spark, args.folder)
    if given.is_file():
        parent = given.path.removesuffix(given.name)
        FolderLoader(loader, parent, args.address).load_file(given.name)
    else:
        FolderLoader(loader, args.folder, args.address).load()


def _watch(args: Namespace) -> None:
    """Upsert the new and rewritten files of a folder: once, or again --every so many seconds."""
    source = FolderLoader(_build_loader(args), args.folder, args.address)
    start_watching(source, args.write_once, args.every).awaitTermination()


def _listen(args: Namespace) -> None:
    """Upsert the files that new storage events name: once, or again --every so many seconds."""
    source = FolderLoader(_build_loader(args), args.folder, args.address)
    spark = source.landing.spark
    notices = spark.readStream.schema(SCHEMAS["bucket_notices"]).parquet(args.notices)
    start_notified_loading(source, notices, args.bucket, args.every).awaitTermination()


def _ingest(args: Namespace) -> None:
    """Load the uploads that a table of delivery events names."""
    loader = _build_loader(args)
    spark = loader.dataset.spark
    arrivals = spark.read.schema(SCHEMAS["arrivals"]).parquet(args.arrivals)
    MODES[args.mode](loader, arrivals, _read_upload_lines(spark, args))


def _follow(args: Namespace) -> None:
    """Upsert the uploads of new delivery events: once, or again --every so many seconds."""
    loader = _build_loader(args)
    spark = loader.dataset.spark
    arrivals = spark.readStream.schema(SCHEMAS["arrivals"]).parquet(args.arrivals)
    start_loading(
        loader, arrivals, lambda: _read_upload_lines(spark, args), args.every
    ).awaitTermination()


def _audit(args: Namespace) -> None:
    """Report the order table's summary, its rows per file, some orders and the log."""
    loader = _build_loader(args)
    table = loader.read()
    orders = (
        audit.filter_by_order_ids(table, args.ids)
        if args.ids
        else audit.get_first_orders(table, 5)
    )
    _write_or_print(audit.summarize_table(table), args, "summary")
    _write_or_print(
        audit.summarize_by_file(table).orderBy("source_file"), args, "files"
    )
    _write_or_print(orders, args, "orders")
    if loader.has_log():
        _write_or_print(loader.read_log().orderBy(desc("arrival_seq")), args, "log")


def _sql(args: Namespace) -> None:
    """Run a Spark SQL query, in which the tables are called <dataset>.<table>."""
    _write_or_print(_dataset(args).spark.sql(args.query), args)


def _compact(args: Namespace) -> None:
    """Rewrite a fragmented table into few files, each sorted by the key."""
    dataset = _dataset(args)
    done = compact(dataset, args.table, _key(dataset, args), args.file_rows)
    print(f"{done.rows_before} rows in {done.files_before} files before")
    print(f"{done.rows_after} rows in {done.files_after} files after")


def _drop(args: Namespace) -> None:
    """Drop the dataset, if it exists, and name the folder that is then safe to remove."""
    if left := tear_down(build_session(), args.dataset, args.path):
        print(left)


def _leftovers(args: Namespace) -> None:
    """List replaced data and the staging of killed runs, to be removed when no job is running."""
    dataset = _dataset(args)
    for path in (*dataset.unused_folders(), *list_staging_folders(dataset)):
        print(path)


def _jobs(_args: Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in discover_jobs().items():
        print(f"{name}: {job.__doc__.splitlines()[0]}")


def _run(args: Namespace) -> None:
    """Run a ready-made job over a folder of input tables."""
    _write_or_print(discover_jobs()[args.job](build_session(), args.inputs), args)


def _dataset(args: Namespace) -> Dataset:
    return Dataset.open(build_session(), args.dataset, args.path)


def _build_loader(args: Namespace) -> Loader:
    dataset = _dataset(args)
    exists = args.table in dataset.tables()
    schema = dataset.entry(args.table).schema() if exists else ORDERS.table_schema
    feed = Feed.of_table(schema, _key(dataset, args))
    return Loader(dataset, args.table, feed, keep_dead_letters=True)


def _key(dataset: Dataset, args: Namespace) -> list[str]:
    return (
        args.key
        or dataset.refresh().definitions.get(args.table, {}).get("key")
        or ORDERS.key
    )


def _read_upload_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(SCHEMAS["upload_lines"]).parquet(args.lines)


def _write_or_print(rows: DataFrame, args: Namespace, part: str = "") -> None:
    """Write the rows to the output folder, or print them whole, a partition at a time."""
    if args.limit is not None:
        rows = rows.limit(args.limit)
    if args.output:
        rows.write.parquet(f"{args.output}/{part}")
        return
    print("|".join(["", *rows.columns, ""]))
    numbered = rows.toDF(*map(str, range(len(rows.columns))))
    texts = (
        coalesce(col(name).cast("string"), lit("NULL")) for name in numbered.columns
    )
    for row in numbered.select(*texts).toLocalIterator():
        print("|".join(["", *row, ""]))
    print()
