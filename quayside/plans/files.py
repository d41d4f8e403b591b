"""Jobs that inspect and validate incoming files without merging them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.feed import ORDERS
from quayside.functions.objects import is_folder_marker
from quayside.loading.files import stage_files, parse_arrival_lines
from quayside.operators.arrivals import (
    filter_csv_arrivals,
    build_manifest,
    find_stale_versions,
    with_source_file,
)
from quayside.operators.validation import validate_files, validate_headers
from quayside.plans.common import read_arrivals_and_lines
from quayside.sources.csv_lines import parse_data_lines, filter_data_lines, is_valid
from quayside.sources.inputs import read_input, read_inputs
from quayside.storage.checkpoints import checkpoint
from quayside.storage.dataset import Dataset
from quayside.storage.staging import StagingTable

FILE_COLUMNS = ", ".join(ORDERS.columns)

_FIELDS = ",".join(['("(?:[^"]|"")*"|[^",][^,]*|)'] * len(ORDERS.columns))

ADDRESSED_CTE = """
addressed AS (
    SELECT *, 'gs://' || bucket_name || '/' || object_name AS source_file,
           lower(right(object_name, 4)) = '.csv' AS is_csv
    FROM arrivals)"""

CHECKED_LINES_CTES = rf"""
contents AS (SELECT *, regexp_replace(line_text, '\r$', '') AS content FROM upload_lines),
texts AS (
    SELECT *, regexp_full_match(content, '{_FIELDS}') AS well_formed,
           [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"')
                 ELSE nullif(field, '') END
            FOR field IN regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM contents),
typed AS (
    SELECT *, f[1] AS order_id, f[2] AS product_name,
           CASE WHEN regexp_full_match(f[3], '[+-]?\d+')
                THEN try_cast(f[3] AS BIGINT) END AS quantity,
           CASE WHEN regexp_full_match(f[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(f[4] AS DOUBLE))
                THEN try_cast(f[4] AS DOUBLE) END AS unit_price,
           CASE WHEN regexp_full_match(f[5], '\d\d\d\d-\d\d-\d\d') AND f[5] >= '0001'
                THEN try_cast(f[5] AS DATE) END AS order_date,
           f[6] AS customer_email, f[7] AS region
    FROM texts),
parsed AS MATERIALIZED (
    SELECT *, CASE WHEN NOT well_formed THEN ['shape'] ELSE [fault FOR fault IN [
               CASE WHEN order_id IS NULL THEN 'order_id' END,
               CASE WHEN f[3] <> '' AND quantity IS NULL THEN 'quantity' END,
               CASE WHEN f[4] <> '' AND unit_price IS NULL THEN 'unit_price' END,
               CASE WHEN f[5] <> '' AND order_date IS NULL THEN 'order_date' END
           ] IF fault IS NOT NULL] END AS faults
    FROM typed),
checked AS (SELECT *, len(faults) = 0 AS ok FROM parsed WHERE line_no > 1 AND content <> '')"""

CHECKED_FILES_CTES = f"""{ADDRESSED_CTE}, {CHECKED_LINES_CTES},
stamped AS (
    SELECT arrival_seq, checked.*, arrived_at AS loaded_at, source_file
    FROM addressed JOIN checked USING (upload_id) WHERE is_csv),
staged AS (
    SELECT * FROM stamped
    WHERE arrival_seq NOT IN (SELECT arrival_seq FROM stamped WHERE NOT ok)),
verdicts AS (
    SELECT arrival_seq, source_file, count(line_no) AS data_lines,
           count(*) FILTER (NOT ok) AS bad_lines,
           count(*) FILTER (list_contains(faults, 'order_id')) AS missing_keys,
           bad_lines = 0 AS accepted
    FROM addressed LEFT JOIN checked USING (upload_id) WHERE is_csv
    GROUP BY arrival_seq, source_file)"""


def file_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each arrival's URI, declared content type and size, and CSV and folder marker flags."""
    return build_manifest(read_input(spark, sf_dir, "arrivals"))


FILE_MANIFEST_SQL = f"""
WITH {ADDRESSED_CTE}
SELECT arrival_seq, source_file, coalesce(content_type, 'unknown') AS content_type,
       coalesce(size_bytes::VARCHAR, 'unknown') AS size_text, is_csv,
       ends_with(object_name, '/') AS is_folder_marker
FROM addressed"""


def filter_csv_suffix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the arrivals the loader reads: those with a ``.csv`` suffix (case-insensitive)."""
    return filter_csv_arrivals(read_input(spark, sf_dir, "arrivals")).select(
        "arrival_seq", "source_file"
    )


FILTER_CSV_SUFFIX_SQL = f"""
WITH {ADDRESSED_CTE} SELECT arrival_seq, source_file FROM addressed WHERE is_csv"""


def filter_directory_marker(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all arrivals except folder markers."""
    arrivals = with_source_file(read_input(spark, sf_dir, "arrivals"))
    return arrivals.filter(~is_folder_marker("object_name")).select(
        "arrival_seq", "source_file"
    )


FILTER_DIRECTORY_MARKER_SQL = f"""
WITH {ADDRESSED_CTE}
SELECT arrival_seq, source_file FROM addressed WHERE NOT ends_with(object_name, '/')"""


def stale_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stale file versions that arrived out of order and would overwrite newer data."""
    return find_stale_versions(read_input(spark, sf_dir, "arrivals"))


STALE_ARRIVALS_SQL = f"""
WITH {ADDRESSED_CTE}
SELECT a.arrival_seq, a.upload_id, a.source_file, a.uploaded_at,
       max(e.uploaded_at) AS newer_uploaded_at
FROM addressed a JOIN addressed e USING (bucket_name, object_name)
WHERE a.is_csv AND e.arrival_seq < a.arrival_seq AND e.uploaded_at > a.uploaded_at
GROUP BY ALL"""


def csv_skip_header(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw data lines, skipping each file's first line and any empty lines."""
    return filter_data_lines(read_input(spark, sf_dir, "upload_lines"))


CSV_SKIP_HEADER_SQL = """
SELECT * FROM upload_lines WHERE line_no > 1 AND line_text NOT IN ('', chr(13))"""


def csv_typed_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse valid data lines into the seven typed order columns, mapped by position."""
    parsed_lines = parse_data_lines(read_input(spark, sf_dir, "upload_lines"))
    return parsed_lines.filter(is_valid()).select(
        "upload_id", "line_no", *ORDERS.columns
    )


CSV_TYPED_SCAN_SQL = f"""
WITH {CHECKED_LINES_CTES} SELECT upload_id, line_no, {FILE_COLUMNS} FROM checked WHERE ok"""


def csv_bad_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write invalid lines and their errors to a quarantine table for the sender to correct."""
    parsed_lines = parse_data_lines(read_input(spark, sf_dir, "upload_lines"))
    invalid = parsed_lines.filter(~is_valid()).select(
        "upload_id", "line_no", "line_text", "faults"
    )
    return Dataset.new(spark, "quarantine").store("bad_lines", invalid)


CSV_BAD_LINES_SQL = f"""
WITH {CHECKED_LINES_CTES} SELECT upload_id, line_no, line_text, faults FROM checked WHERE NOT ok"""


def csv_header_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check skipped headers for reordered or renamed columns, or a data row that would be lost."""
    return validate_headers(*read_inputs(spark, sf_dir, "arrivals", "upload_lines"))


CSV_HEADER_CHECK_SQL = f"""
WITH {ADDRESSED_CTE}, {CHECKED_LINES_CTES},
headers AS (
    SELECT *, '{",".join(ORDERS.columns)}' AS expected,
           translate(content, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ" ' || chr(65279),
                     'abcdefghijklmnopqrstuvwxyz') AS cleaned
    FROM parsed WHERE line_no = 1)
SELECT upload_id, content AS header,
       CASE WHEN content IS NULL THEN 'absent'
            WHEN content = expected THEN 'exact'
            WHEN cleaned = expected THEN 'cosmetic'
            WHEN list_sort(split(cleaned, ',')) = list_sort(split(expected, ',')) THEN 'reordered'
            WHEN len(faults) = 0 THEN 'data' ELSE 'other' END AS verdict
FROM (SELECT DISTINCT upload_id FROM addressed WHERE is_csv) LEFT JOIN headers USING (upload_id)"""


def reject_bad_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each incoming CSV file passes validation, with the supporting line counts."""
    return _validate_arrivals(spark, sf_dir).select(
        "arrival_seq",
        "source_file",
        "data_lines",
        "bad_lines",
        "missing_keys",
        "accepted",
    )


REJECT_BAD_FILE_SQL = f"WITH {CHECKED_FILES_CTES} SELECT * FROM verdicts"


def required_key_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return incoming CSV files with missing order IDs and the number of affected lines."""
    validated = _validate_arrivals(spark, sf_dir)
    return validated.filter("missing_keys > 0").select(
        "arrival_seq", "source_file", "missing_keys"
    )


REQUIRED_KEY_CHECK_SQL = f"""
WITH {CHECKED_FILES_CTES}
SELECT arrival_seq, source_file, missing_keys FROM verdicts WHERE missing_keys > 0"""


def load_error_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a JSON report per rejected file with each error type's count and first line number."""
    rejected = _validate_arrivals(spark, sf_dir).filter(~col("accepted"))
    return rejected.select("arrival_seq", "source_file", "error_count", "errors")


LOAD_ERROR_REPORT_SQL = f"""
WITH {CHECKED_FILES_CTES},
per_fault AS (
    SELECT arrival_seq, source_file, fault, count(*) AS lines, min(line_no) AS first_line
    FROM (SELECT *, unnest(faults) AS fault FROM stamped) GROUP BY ALL)
SELECT arrival_seq, source_file, sum(lines)::BIGINT AS error_count,
       to_json(list(struct_pack(fault, lines, first_line) ORDER BY fault))::VARCHAR AS errors
FROM per_fault GROUP BY ALL"""


def lineage_stamp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each CSV arrival's valid lines with lineage columns for load time and source file."""
    parsed_lines = parse_arrival_lines(*read_arrivals_and_lines(spark, sf_dir))
    return parsed_lines.filter(is_valid()).select(
        "arrival_seq", "line_no", *ORDERS.table_columns
    )


LINEAGE_STAMP_SQL = f"""
WITH {CHECKED_FILES_CTES}
SELECT arrival_seq, line_no, {FILE_COLUMNS}, loaded_at, source_file FROM stamped WHERE ok"""


def stage_stamped_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage rows with lineage columns, return those from valid files and drop the staging table."""
    arrivals, lines = read_arrivals_and_lines(spark, sf_dir)
    with StagingTable(Dataset.new(spark, "staging")) as staging:
        accepted_rows = stage_files(arrivals, lines, staging.write).accepted_rows()
        return checkpoint(
            accepted_rows.select("arrival_seq", "line_no", *ORDERS.table_columns)
        )


STAGE_STAMPED_ROWS_SQL = f"""
WITH {CHECKED_FILES_CTES}
SELECT arrival_seq, line_no, {FILE_COLUMNS}, loaded_at, source_file FROM staged"""


def _validate_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return validate_files(*read_arrivals_and_lines(spark, sf_dir))
