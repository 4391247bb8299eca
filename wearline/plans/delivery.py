"""Load deliveries of text exports: telemetry files, end-label files, and what is wrong with them.

A delivery is a table of lines (file_name, line_no, line). Lines that can't be read are never dropped
in silence: they go to a quarantine table with file, line number and reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schema import CYCLE_KEY, HORIZONS, MACHINE, RUL_CAP, SENSORS, SETTINGS
from ..session import work_dir
from ..sources import tables as T

FIELDS = ["unit_id", "cycle", *SETTINGS, *SENSORS]
FILE = r"^(train|test|RUL)_(.+)\.txt$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _stripped(line: Column) -> Column:
    return F.regexp_replace(line, r"^\s+|\s+$", "")


def parse_telemetry(lines: DataFrame) -> DataFrame:
    """Lines of telemetry files with their fields as columns and ``reason``, null for valid lines.

    Files are those named train_D.txt and test_D.txt; blank lines are left out. NaN reads as null.
    """
    kind = F.regexp_extract("file_name", FILE, 1)
    parts = (lines.filter(kind.isin("train", "test"))
             .select("file_name", "line_no", kind.alias("split"), F.regexp_extract("file_name", FILE, 2).alias("dataset_id"),
                     _stripped(F.col("line")).alias("_text"))
             .filter("_text <> ''").withColumn("_f", F.split("_text", r"\s+")))
    keys, readings = F.slice("_f", 1, 2), F.slice("_f", 3, len(FIELDS))
    reason = (F.when(F.size("_f") != len(FIELDS), F.concat(F.size("_f").cast("string"), F.lit(f" fields instead of {len(FIELDS)}")))
               .when(~F.forall(keys, lambda x: x.rlike("^[0-9]+$") & x.try_cast("bigint").isNotNull()), "unit or cycle is no whole number")
               .when(~F.forall(readings, lambda x: x.rlike(NUMBER) | (F.lower(x) == "nan")), "unreadable setting or reading"))
    value = lambda k: F.get("_f", F.lit(k))
    columns = [value(k).try_cast("bigint").alias(name) if k < 2 else
               F.when(F.lower(value(k)) != "nan", value(k).try_cast("double")).alias(name) for k, name in enumerate(FIELDS)]
    return parts.select("file_name", "line_no", "dataset_id", "split", *columns, reason.alias("reason"))


def raw_telemetry_text(spark: SparkSession, sf_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every valid telemetry line of the delivery; invalid ones are written to the table ``quarantine``."""
    parsed = parse_telemetry(T.read_table(spark, sf_dir, "export_lines"))
    write_quarantine(parsed, quarantine or work_dir(spark, "delivery-quarantine"))
    return parsed.filter("reason IS NULL").select("dataset_id", "split", *FIELDS)


def write_quarantine(parsed: DataFrame, path: str) -> None:
    parsed.filter("reason IS NOT NULL").select("file_name", "line_no", "reason").write.mode("overwrite").parquet(path)


def check_delivery(lines: DataFrame, parsed: DataFrame, labels: DataFrame) -> DataFrame:
    """(dataset_id, reason) of every dataset in the delivery; the reason is null if it can be loaded."""
    kind = F.regexp_extract("file_name", FILE, 1)
    files = (lines.select("file_name").distinct().filter(kind != "")
             .groupBy(F.regexp_extract("file_name", FILE, 2).alias("dataset_id")).agg(F.count(F.lit(1)).alias("files")))
    machines = parsed.filter("reason IS NULL AND split = 'test'").groupBy("dataset_id").agg(F.count_distinct("unit_id").alias("machines"))
    counts = labels.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("labels"), F.count_if(F.col("label").isNull()).alias("unreadable"))
    found = files.join(machines, "dataset_id", "left").join(counts, "dataset_id", "left").fillna(0)
    return found.select("dataset_id", F.when(F.col("files") < 3, "a file is missing")
                        .when(F.col("unreadable") > 0, "an end label is unreadable")
                        .when(F.col("labels") != F.col("machines"), "end labels and test machines differ in number").alias("reason"))


def load_text_delivery(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Labelled histories of every dataset whose three files fit together.

    Of repeated cycles the last line counts. Writes ``quarantine`` (unreadable lines), ``datasets``
    (each with the reason for refusing it, if any) and ``telemetry`` by dataset and split under ``root``.
    """
    root = root or work_dir(spark, "delivery")
    lines = T.read_table(spark, sf_dir, "export_lines")
    parsed = parse_telemetry(lines)
    text = _stripped(F.col("line"))
    labels = (lines.filter(F.regexp_extract("file_name", FILE, 1) == "RUL").filter(text != "")
              .select("file_name", "line_no", F.regexp_extract("file_name", FILE, 2).alias("dataset_id"),
                      F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint")).alias("label")))
    bad_labels = labels.filter("label IS NULL").select("file_name", "line_no", F.lit("unreadable end label").alias("reason"))
    write_quarantine(parsed.select("file_name", "line_no", "reason").union(bad_labels), f"{root}/quarantine")
    check_delivery(lines, parsed, labels).write.mode("overwrite").parquet(f"{root}/datasets")
    accepted = F.broadcast(spark.read.parquet(f"{root}/datasets").filter("reason IS NULL").select("dataset_id"))

    rest = [c for c in FIELDS if c not in CYCLE_KEY]
    rows = (parsed.filter("reason IS NULL").join(accepted, "dataset_id").groupBy(*CYCLE_KEY)
            .agg(F.max_by(F.struct(*rest), "line_no").alias("_last")).select(*CYCLE_KEY, "_last.*"))
    ends = rows.groupBy(*MACHINE).agg(F.max("cycle").alias("last_cycle"))
    # One label line and one machine each: the tables ranked here are as short as the fleet.
    by_unit = Window.partitionBy("dataset_id").orderBy("unit_id")
    by_line = Window.partitionBy("dataset_id").orderBy("line_no")
    matched = ends.filter("split = 'test'").withColumn("_k", F.row_number().over(by_unit)).join(
        labels.withColumn("_k", F.row_number().over(by_line)).select("dataset_id", "_k", "label"), ["dataset_id", "_k"])
    ends = ends.join(matched.select(*MACHINE, "label"), MACHINE, "left")
    rul = F.least(F.col("last_cycle") - F.col("cycle") + F.coalesce("label", F.lit(0)), F.lit(RUL_CAP)).cast("bigint")
    out = rows.join(ends, MACHINE).withColumn("rul", rul).select(
        *CYCLE_KEY, "rul", *[(F.col("rul") <= h).cast("int").alias(f"failure_{h}") for h in HORIZONS], *SETTINGS, *SENSORS)
    out.write.mode("overwrite").partitionBy("dataset_id", "split").parquet(f"{root}/telemetry")
    return spark.read.schema(out.schema).parquet(f"{root}/telemetry").select(*out.columns)


#: Columns of the milling machine's export and the types they are read as.
MILLING = {
    "UDI": ("udi", "bigint"), "Product ID": ("product_id", "string"), "Type": ("product_type", "string"),
    "Air temperature [K]": ("air_temperature_k", "double"), "Process temperature [K]": ("process_temperature_k", "double"),
    "Rotational speed [rpm]": ("rotational_speed_rpm", "double"), "Torque [Nm]": ("torque_nm", "double"),
    "Tool wear [min]": ("tool_wear_min", "double"), "Machine failure": ("machine_failure", "bigint"),
    "TWF": ("twf", "bigint"), "HDF": ("hdf", "bigint"), "PWF": ("pwf", "bigint"), "OSF": ("osf", "bigint"), "RNF": ("rnf", "bigint"),
}
FLAGS = ["twf", "hdf", "pwf", "osf", "rnf"]
#: A comma and the field after it: in double quotes, where two stand for one, or plain.
CSV_FIELD = r',\s*("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*)\s*(?=,|$)'


def csv_fields(line: Column) -> Column:
    """The fields of a comma-separated line without quotes and surrounding white space; null if quotes don't match."""
    led = F.concat(F.lit(","), _stripped(line))
    quoted = lambda f: F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    fields = F.regexp_extract_all(led, F.lit(CSV_FIELD), F.lit(1))
    whole = F.regexp_replace(led, CSV_FIELD, "") == ""
    return F.when(whole, F.transform(fields, lambda f: _stripped(F.when(f.startswith('"'), quoted(f)).otherwise(f))))


def parse_milling(lines: DataFrame) -> DataFrame:
    """Lines of one milling export with typed columns, ``failure`` and ``reason``, null for valid lines.

    The first line that isn't blank names the columns, in any order; missing ones are null.
    """
    lines = lines.filter(_stripped(F.col("line")) != "")
    header = lines.select("line_no", csv_fields(F.col("line")).alias("names")).orderBy("line_no").first()
    names = (header.names if header else None) or []
    text = {column: F.get("_f", F.lit(names.index(name))) if name in names else F.lit(None).cast("string")
            for name, (column, _) in MILLING.items()}
    text = {column: F.when(value != "", value) for column, value in text.items()}
    unlike = lambda columns, pattern: F.exists(F.array(*(text[c] for c in columns)), lambda x: F.coalesce(~x.rlike(pattern), F.lit(False)))
    measured = [column for column, kind in MILLING.values() if kind == "double"]
    has_failure = "Machine failure" in names
    failed = F.coalesce(text["machine_failure"].isin("0", "1"), F.lit(False)) if has_failure else F.lit(True)
    reason = (F.when(F.col("_f").isNull(), "unmatched quotes")
               .when(F.size("_f") != len(names), F.concat(F.size("_f").cast("string"), F.lit(f" fields instead of {len(names)}")))
               .when(F.coalesce(~text["udi"].rlike("^[+-]?[0-9]+$"), F.lit(True)) | text["udi"].try_cast("bigint").isNull(), "UDI is no whole number")
               .when(unlike(measured, NUMBER), "unreadable measurement")
               .when(unlike(FLAGS, "^[01]$") | ~failed, "a flag is neither 0 nor 1"))
    rows = lines.filter(F.col("line_no") > header.line_no) if header else lines
    rows = rows.select("file_name", "line_no", csv_fields(F.col("line")).alias("_f"))
    rows = rows.select("file_name", "line_no", *(text[column].try_cast(kind).alias(column) for column, kind in MILLING.values()), reason.alias("reason"))
    failure = F.col("machine_failure") if has_failure else F.coalesce(F.greatest(*FLAGS), F.lit(0))
    return rows.withColumn("failure", failure.cast("bigint"))


def load_milling_export(spark: SparkSession, sf_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every valid line of the delivered milling export; invalid ones are written to the table ``quarantine``."""
    parsed = parse_milling(T.read_table(spark, sf_dir, "export_lines").filter("file_name = 'milling.csv'"))
    write_quarantine(parsed, quarantine or work_dir(spark, "milling-quarantine"))
    return parsed.filter("reason IS NULL").select(*(column for column, _ in MILLING.values()), "failure")


_NUMBERS = ", ".join(f"CASE WHEN lower(f[{k}]) <> 'nan' THEN TRY_CAST(f[{k}] AS DOUBLE) END AS {name}"
                     for k, name in enumerate(FIELDS, 1) if k > 2)
_VALID = f"""
SELECT line_no, regexp_extract(file_name, '{FILE}', 2) AS dataset_id, regexp_extract(file_name, '{FILE}', 1) AS split,
  TRY_CAST(f[1] AS BIGINT) AS unit_id, TRY_CAST(f[2] AS BIGINT) AS cycle, {_NUMBERS}
FROM (SELECT *, regexp_split_to_array(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), '\\s+') AS f FROM export_lines
      WHERE regexp_matches(file_name, '^(train|test)_(.+)\\.txt$'))
WHERE len(f) = 26 AND regexp_matches(f[1], '^[0-9]+$') AND regexp_matches(f[2], '^[0-9]+$')
  AND len(list_filter(f[3:], lambda x: NOT regexp_matches(x, '{NUMBER}') AND lower(x) <> 'nan')) = 0
"""
RAW_TELEMETRY_TEXT_SQL = f"SELECT dataset_id, split, {', '.join(FIELDS)} FROM ({_VALID})"

LOAD_TEXT_DELIVERY_SQL = f"""
WITH v AS (SELECT * FROM ({_VALID}) QUALIFY row_number() OVER (PARTITION BY dataset_id, split, unit_id, cycle ORDER BY line_no DESC) = 1),
l AS (SELECT regexp_extract(file_name, '{FILE}', 2) AS dataset_id, TRY_CAST(trim(line, E' \\t\\r\\n') AS BIGINT) AS label,
        row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS k
      FROM export_lines WHERE file_name LIKE 'RUL\\_%.txt' ESCAPE '\\' AND trim(line, E' \\t\\r\\n') <> ''),
u AS (SELECT dataset_id, unit_id, row_number() OVER (PARTITION BY dataset_id ORDER BY unit_id) AS k
      FROM (SELECT DISTINCT dataset_id, unit_id FROM v WHERE split = 'test')),
good AS (SELECT dataset_id FROM (SELECT dataset_id, count(*) AS n, count(label) AS m FROM l GROUP BY ALL)
         JOIN (SELECT dataset_id, count(*) AS machines FROM u GROUP BY ALL) USING (dataset_id)
         WHERE n = m AND n = machines AND dataset_id IN (SELECT dataset_id FROM v WHERE split = 'train')),
r AS (SELECT v.*, least(max(cycle) OVER (PARTITION BY v.dataset_id, split, v.unit_id) - cycle
        + CASE WHEN split = 'test' THEN label ELSE 0 END, 125) AS rul
      FROM v JOIN good USING (dataset_id) LEFT JOIN u USING (dataset_id, unit_id) LEFT JOIN l ON l.dataset_id = v.dataset_id AND l.k = u.k)
SELECT dataset_id, split, unit_id, cycle, rul, CAST(rul <= 30 AS INTEGER) AS failure_30, CAST(rul <= 72 AS INTEGER) AS failure_72,
  {', '.join(SETTINGS + SENSORS)} FROM r
"""
