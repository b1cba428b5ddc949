"""Loading delivered CSV files, given as one row per line, into typed tables.

Each line is one record in the delivery dialect: comma separator; a field may be
enclosed in double quotes, inside which ``""`` stands for one quote and commas
are data; spaces and tabs outside quotes are dropped; an unquoted field that is
then empty, ``NULL`` or ``null`` is NULL. Line 1 of a file is its header and
empty lines are skipped.

Parsing is done with built-in regular-expression and array functions, so it
runs in the JVM on every executor with no Python per row. A line that is not a
well-formed record, or breaks a rule of its table, is set aside with the first
rule it breaks instead of failing the load.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources import contracts
from ledgerlens.sources.contracts import TableContract, reject_reason, text_limits, typed_columns

# One field: quoted (quotes doubled inside, spaces or tabs around) or unquoted
# (no comma and no quote). Possessive quantifiers keep matching linear.
QUOTED_FIELD = r'[ \t]*"(?:[^"]++|"")*+"[ \t]*'
UNQUOTED_FIELD = r'[^,"]*+'
FIELD = f"(?:{QUOTED_FIELD}|{UNQUOTED_FIELD})"
RECORD = rf"^{FIELD}(?:,{FIELD})*+\z"
# Every field preceded by a comma, once a comma is put in front of the line.
SEPARATED_FIELD = f",({FIELD})"

# Unquoted field values that mean "missing".
NULL_TOKENS = ("", "NULL", "null")

EXPENSE_FIELDS = contracts.EXPENSES.names
AREA_FIELDS = contracts.AREAS.names
BUDGET_FIELDS = contracts.BUDGET.names

# Delivered file names of each kind.
EXPENSE_PREFIX = "expenses/"
AREA_FILE = "catalog/areas.csv"
BUDGET_FILE = "budget/budget_2024.csv"

DELIVERY = ("file_name", "received_at", "line_no")

# Accepted expense lines: the delivery, the typed id and the text fields as read.
LOADED_EXPENSES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("expense_id", T.LongType()),
    *[T.StructField(n, T.StringType()) for n in EXPENSE_FIELDS[1:]],
])


def _unquote(raw: Column) -> Column:
    trimmed = F.regexp_replace(raw, r"^[ \t]+|[ \t]+$", "")
    inner = F.replace(F.substring(trimmed, F.lit(2), F.length(trimmed) - F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(trimmed.startswith('"'), inner).when(~trimmed.isin(*NULL_TOKENS), trimmed)


def split_record(line: Column) -> Column:
    """The field values of a CSV line as an array, NULL when it is not well formed."""
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(SEPARATED_FIELD), 1)
    return F.when(line.rlike(RECORD), F.transform(raw_fields, _unquote))


def data_lines(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Lines other than each file's header (line 1) and empty lines.

    Copies of a line (equal file, arrival time and line number) are the same
    line and are kept once; streaming callers that remove repeats themselves
    pass ``dedupe=False``.
    """
    kept = lines.filter((F.col("line_no") != 1) & (F.col("line") != ""))
    return kept.dropDuplicates([*DELIVERY, "line"]) if dedupe else kept


def _with_record(lines: DataFrame) -> DataFrame:
    """Lines with the field values in ``_fields``.

    The array of one record is exploded so that a filter on the fields stays above it: pushed below, it
    would parse the line again for each field that it looks at.
    """
    return lines.select("*", F.explode(F.array(split_record(F.col("line")))).alias("_fields"))


def _with_fields(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    return _with_record(lines).select(
        *lines.columns,
        (F.col("_fields").isNull() | (F.size("_fields") != len(names))).alias("_bad_shape"),
        *[F.get(F.col("_fields"), i).alias(n) for i, n in enumerate(names)],
    )


def classify_lines(lines: DataFrame, contract: TableContract, dedupe: bool = True) -> DataFrame:
    """Data lines with their typed fields and ``reject_reason`` (NULL if accepted)."""
    parsed = _with_fields(data_lines(lines, dedupe), contract.names)
    reason = reject_reason(contract, F.col("_bad_shape"))
    return parsed.select(*DELIVERY, "line", *typed_columns(contract), reason.alias("reject_reason"))


def classify_expense_lines(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Expense-file data lines with their fields and ``reject_reason`` (NULL if accepted)."""
    return classify_lines(lines.filter(F.col("file_name").startswith(EXPENSE_PREFIX)), contracts.EXPENSES, dedupe)


def classify_area_lines(lines: DataFrame) -> DataFrame:
    """Area-catalogue data lines with their fields and ``reject_reason``."""
    return classify_lines(lines.filter(F.col("file_name") == AREA_FILE), contracts.AREAS)


def classify_budget_lines(lines: DataFrame) -> DataFrame:
    """Budget data lines with typed month and amount and ``reject_reason``."""
    return classify_lines(lines.filter(F.col("file_name") == BUDGET_FILE), contracts.BUDGET)


def accepted(classified: DataFrame, columns: Sequence[str]) -> DataFrame:
    return classified.filter(F.col("reject_reason").isNull()).select(*DELIVERY, *columns)


def load_expense_extract(lines: DataFrame) -> DataFrame:
    """Accepted expense lines as typed raw expense rows, one per line of every delivery."""
    return accepted(classify_expense_lines(lines), EXPENSE_FIELDS)


def load_area_extract(lines: DataFrame) -> DataFrame:
    return accepted(classify_area_lines(lines), AREA_FIELDS)


def load_budget_extract(lines: DataFrame) -> DataFrame:
    return accepted(classify_budget_lines(lines), BUDGET_FIELDS)


def conform_expense_lines(lines: DataFrame) -> DataFrame:
    """Every expense data line with the first rule it breaks, NULL if none."""
    return classify_expense_lines(lines).select(*DELIVERY, "reject_reason")


def _is_known(file_name: Column) -> Column:
    return file_name.startswith(EXPENSE_PREFIX) | file_name.isin(AREA_FILE, BUDGET_FILE)


def line_outcomes(lines: DataFrame) -> DataFrame:
    """Lines of files of any kind with their ``reject_reason``, from one scan and one parse.

    The file's name says whose rules hold; a file of no known kind has no fields to load.
    """
    def outcome(contract: TableContract) -> Column:
        place = {name: i for i, name in enumerate(contract.names)}
        bad_shape = F.col("_fields").isNull() | (F.size("_fields") != len(place))
        return reject_reason(contract, bad_shape, lambda name: F.get("_fields", F.lit(place[name])))

    file_name = F.col("file_name")
    reason = (
        F.when(file_name.startswith(EXPENSE_PREFIX), outcome(contracts.EXPENSES))
        .when(file_name == AREA_FILE, outcome(contracts.AREAS))
        .when(file_name == BUDGET_FILE, outcome(contracts.BUDGET))
        .otherwise("field_count")
    )
    return _with_record(lines).select(*DELIVERY, "line", reason.alias("reject_reason"))


def load_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine: every rejected data line of the expense, catalogue and budget files with its text and reason."""
    known = data_lines(lines.filter(_is_known(F.col("file_name"))))
    return line_outcomes(known).filter(F.col("reject_reason").isNotNull())


def load_counts(lines: DataFrame) -> DataFrame:
    """Per delivery: data lines, loaded rows and rejected lines (loaded + rejected = data lines).

    Deliveries with no data line at all are kept with zero counts.
    """
    is_data, is_good = (F.col("line_no") != 1) & (F.col("line") != ""), F.col("reject_reason").isNull()
    return line_outcomes(lines.dropDuplicates([*DELIVERY, "line"])).groupBy("file_name", "received_at").agg(
        F.count_if(is_data).alias("data_lines"),
        F.count_if(is_data & is_good).alias("loaded"),
        F.count_if(is_data & ~is_good).alias("rejected"),
    )


def load_with_quarantine(classified: DataFrame, columns: Sequence[str], target: str) -> tuple[DataFrame, DataFrame]:
    """Write classified lines once, split by outcome, and return (loaded, quarantine).

    Accepted and rejected lines come from one parse and one write, partitioned by
    outcome, so neither side re-reads or re-parses the delivery.
    """
    spark = classified.sparkSession
    outcome = F.when(F.col("reject_reason").isNull(), "loaded").otherwise("rejected")
    classified.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy("outcome").parquet(target)
    # The stated schema also reads a load of no lines, which leaves no file to infer it from.
    written = spark.read.schema(classified.schema.add("outcome", "string")).parquet(target)
    loaded = written.filter(F.col("outcome") == "loaded").select(*DELIVERY, *columns)
    quarantine = written.filter(F.col("outcome") == "rejected").select(*DELIVERY, "line", "reject_reason")
    return loaded, quarantine


def delivery_counts(loaded: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Loaded and rejected lines per delivery, from a finished load."""
    sides = loaded.select("file_name", "received_at", F.lit(True).alias("_ok")).unionByName(
        quarantine.select("file_name", "received_at", F.lit(False).alias("_ok"))
    )
    return sides.groupBy("file_name", "received_at").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("_ok")).alias("loaded"),
        F.count_if(~F.col("_ok")).alias("rejected"),
    )


# --- the same results restated in DuckDB SQL, for tests --------------------------------

_RE2_FIELD = '(?:[ \\t]*"(?:[^"]|"")*"[ \\t]*|[^,"]*)'
_UNQUOTE = (
    "list_transform(regexp_extract_all(',' || line, ',(" + _RE2_FIELD + ")', 1), "
    "lambda f: CASE WHEN starts_with(trim(f, ' \t'), '\"') "
    "THEN replace(trim(f, ' \t')[2:-2], '\"\"', '\"') "
    "WHEN trim(f, ' \t') IN ('', 'NULL', 'null') THEN NULL ELSE trim(f, ' \t') END)"
)
_DISTINCT_LINES = "(SELECT DISTINCT file_name, received_at, line_no, line FROM extract_lines)"
_FIELDS = f"CASE WHEN regexp_full_match(line, '{_RE2_FIELD}(?:,{_RE2_FIELD})*') THEN {_UNQUOTE} END"


def _lines_sql(where: str, names: Sequence[str]) -> str:
    picks = ", ".join(f"f[{i + 1}] AS {n}" for i, n in enumerate(names))
    return (
        f"(SELECT *, {picks}, (f IS NULL OR len(f) <> {len(names)}) AS bad_shape FROM "
        f"(SELECT file_name, received_at, line_no, line, {_FIELDS} AS f FROM {_DISTINCT_LINES} "
        f"WHERE line_no <> 1 AND line <> '' AND {where}))"
    )


def _too_long_sql(limits: Mapping[str, int]) -> str:
    return " OR ".join(f"coalesce(length({c}) > {n}, false)" for c, n in limits.items())


_EXPENSE_REASON = f"""CASE WHEN bad_shape THEN 'field_count' WHEN expense_id IS NULL THEN 'missing_required'
  WHEN NOT regexp_full_match(expense_id, '-?[0-9]+') OR TRY_CAST(expense_id AS BIGINT) IS NULL THEN 'bad_type'
  WHEN {_too_long_sql(text_limits(contracts.EXPENSES))} THEN 'too_long' END"""
_AREA_REASON = f"""CASE WHEN bad_shape THEN 'field_count' WHEN area_id IS NULL THEN 'missing_required'
  WHEN {_too_long_sql(text_limits(contracts.AREAS))} THEN 'too_long' END"""
_BUDGET_REASON = f"""CASE WHEN bad_shape THEN 'field_count' WHEN area_id IS NULL OR month_num IS NULL THEN 'missing_required'
  WHEN NOT regexp_full_match(month_num, '-?[0-9]{{1,2}}') THEN 'bad_type'
  WHEN budget_amount IS NOT NULL AND NOT regexp_full_match(budget_amount, '-?[0-9]+(\\.[0-9]+)?') THEN 'bad_type'
  WHEN {_too_long_sql(text_limits(contracts.BUDGET))} THEN 'too_long' END"""

_EXPENSE_LINES = _lines_sql("starts_with(file_name, 'expenses/')", EXPENSE_FIELDS)
_AREA_LINES = _lines_sql("file_name = 'catalog/areas.csv'", AREA_FIELDS)
_BUDGET_LINES = _lines_sql("file_name = 'budget/budget_2024.csv'", BUDGET_FIELDS)

CONFORM_EXPENSE_LINES_SQL = f"SELECT file_name, received_at, line_no, {_EXPENSE_REASON} AS reject_reason FROM {_EXPENSE_LINES}"

LOAD_EXPENSE_EXTRACT_SQL = f"""SELECT file_name, received_at, line_no, CAST(expense_id AS BIGINT) AS expense_id,
  {", ".join(EXPENSE_FIELDS[1:])} FROM {_EXPENSE_LINES} WHERE ({_EXPENSE_REASON}) IS NULL"""

LOAD_AREA_EXTRACT_SQL = f"""SELECT file_name, received_at, line_no, {", ".join(AREA_FIELDS)}
FROM {_AREA_LINES} WHERE ({_AREA_REASON}) IS NULL"""

LOAD_BUDGET_EXTRACT_SQL = f"""SELECT file_name, received_at, line_no, area_id, area_name, month_name,
  CAST(month_num AS INT) AS month_num, CAST(budget_amount AS DOUBLE) AS budget_amount, currency
FROM {_BUDGET_LINES} WHERE ({_BUDGET_REASON}) IS NULL"""

_ALL_REASONS = f"""(SELECT file_name, received_at, line_no, line, {_EXPENSE_REASON} AS reject_reason FROM {_EXPENSE_LINES}
UNION ALL SELECT file_name, received_at, line_no, line, {_AREA_REASON} FROM {_AREA_LINES}
UNION ALL SELECT file_name, received_at, line_no, line, {_BUDGET_REASON} FROM {_BUDGET_LINES}
UNION ALL SELECT file_name, received_at, line_no, line, 'field_count' FROM {_DISTINCT_LINES}
  WHERE line_no <> 1 AND line <> '' AND NOT starts_with(file_name, 'expenses/')
  AND file_name NOT IN ('catalog/areas.csv', 'budget/budget_2024.csv'))"""

LOAD_REJECTS_SQL = f"SELECT * FROM {_ALL_REASONS} WHERE reject_reason IS NOT NULL"

LOAD_COUNTS_SQL = f"""SELECT d.file_name, d.received_at, CAST(coalesce(c.data_lines, 0) AS BIGINT) AS data_lines,
  CAST(coalesce(c.loaded, 0) AS BIGINT) AS loaded, CAST(coalesce(c.rejected, 0) AS BIGINT) AS rejected
FROM (SELECT DISTINCT file_name, received_at FROM extract_lines) d
LEFT JOIN (SELECT file_name, received_at, count(*) AS data_lines, count_if(reject_reason IS NULL) AS loaded,
  count_if(reject_reason IS NOT NULL) AS rejected FROM {_ALL_REASONS} GROUP BY ALL) c
ON d.file_name = c.file_name AND d.received_at = c.received_at"""
