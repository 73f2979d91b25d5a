"""Staff records: space-separated member lines and JSON person documents.

Member lines are parsed strictly (exactly four single-space-separated fields,
integer id and age); anything else is quarantined with its line id. Parsed
members feed three warehouse patterns: append by position, create-or-replace,
and drop-if-exists. JSON documents are parsed without a schema into VARIANT
values, so one pass both classifies a document and reads typed fields.
"""

from __future__ import annotations

import json
import posixpath
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parsing import checked_int, rstrip_ws, strip_ws
from tidewater.operators import warehouse
from tidewater.session import read_table, run_folder
from tidewater.sources import files

MEMBER_SCHEMA = "id bigint, name string, gender string, age int"
MEMBER_COLUMNS = ["id", "name", "gender", "age"]


def parse_member_lines(lines: DataFrame) -> DataFrame:
    """Split member lines; adds ``_valid`` and the typed fields to every row."""
    fields = F.split(rstrip_ws("line"), " ", -1)

    def field(i: int) -> Column:
        return strip_ws(F.get(fields, F.lit(i)))

    four = F.size(fields) == 4
    member_id = F.when(four, checked_int(field(0), "bigint"))
    name = F.when(four, field(1))
    gender = F.when(four, field(2))
    age = F.when(four, checked_int(field(3), "int"))
    valid = four & member_id.isNotNull() & (name != F.lit("")) & gender.isNotNull() & age.isNotNull()
    return lines.select(
        "line_id",
        "line",
        F.coalesce(valid, F.lit(False)).alias("_valid"),
        member_id.alias("id"),
        name.alias("name"),
        gender.alias("gender"),
        age.alias("age"),
    )


def valid_members(parsed: DataFrame) -> DataFrame:
    return parsed.filter("_valid").select("line_id", *MEMBER_COLUMNS)


def invalid_member_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("_valid")).select("line_id", "line")


def parse_and_quarantine(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Parse once into a staged table; write the quarantine; return valid members."""
    staged_path = posixpath.join(folder, "parsed")
    parse_member_lines(lines).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    invalid_member_lines(staged).write.mode("overwrite").parquet(posixpath.join(folder, "quarantine"))
    return valid_members(staged)


def member_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed member rows from raw lines; invalid lines are quarantined."""
    folder = run_folder(spark, "member_line_parse")
    return parse_and_quarantine(spark, read_table(spark, data_dir, "member_lines"), folder)


_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"

MEMBER_LINE_PARSE_SQL = f"""
WITH s AS (
  SELECT line_id, list_transform(string_split(rtrim(line, {_WS}), ' '), lambda x: trim(x, {_WS})) AS f
  FROM member_lines
)
SELECT line_id, CAST(f[1] AS BIGINT) AS id, f[2] AS name, f[3] AS gender, CAST(f[4] AS INTEGER) AS age
FROM s
WHERE len(f) = 4 AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND f[2] <> '' AND regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
"""

MEMBERS_TABLE = "members"
SNAPSHOT_TABLE = "members_snapshot"


def append_members(members: DataFrame, table: str = MEMBERS_TABLE) -> None:
    """Append members by column position to an existing table; never replaces."""
    warehouse.insert_by_position(members.select(*MEMBER_COLUMNS), table)


def member_warehouse_overwrite(spark: SparkSession, data_dir: str, table: str = SNAPSHOT_TABLE) -> DataFrame:
    """Create or replace the snapshot table with the parsed members; run twice."""
    folder = run_folder(spark, "member_warehouse_overwrite")
    members = parse_and_quarantine(spark, read_table(spark, data_dir, "member_lines"), folder)
    for _ in range(2):
        warehouse.overwrite_table(members.select(*MEMBER_COLUMNS), table)
    return spark.table(table)


MEMBER_WAREHOUSE_OVERWRITE_SQL = f"SELECT id, name, gender, age FROM ({MEMBER_LINE_PARSE_SQL})"


def table_drop_if_exists(
    spark: SparkSession, data_dir: str, names: tuple[str, ...] = (SNAPSHOT_TABLE, "members_gone")
) -> DataFrame:
    """Drop tables only if they exist, twice; report existence before and after.

    The snapshot table is first written as ``member_warehouse_overwrite`` does.
    """
    member_warehouse_overwrite(spark, data_dir, names[0])
    before = {name: warehouse.table_exists(spark, name) for name in names}
    for _ in range(2):
        for name in names:
            warehouse.drop_if_exists(spark, name)
    rows = [(name, before[name], warehouse.table_exists(spark, name)) for name in names]
    return spark.createDataFrame(rows, "table_name string, existed_before boolean, exists_after boolean")


TABLE_DROP_IF_EXISTS_SQL = """
SELECT * FROM (VALUES ('members_snapshot', true, false), ('members_gone', false, false))
  t(table_name, existed_before, exists_after)
"""


# --------------------------------------------------------------------------
# JSON documents
# --------------------------------------------------------------------------

#: JSON's name for the type of each parsed value.
JSON_TYPES = {str: "string", int: "integer", float: "decimal", bool: "boolean", type(None): "null", dict: "object", list: "array"}
_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def one_json_value(text: str) -> Column:
    """Whether a text can be one JSON value and nothing else.

    The JSON functions stop after the first value and take single quotes. A text
    with more in it is no longer one element when it is wrapped in an array or an
    object; quotes count outside of double-quoted strings.
    """
    wrapped = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    keyed = F.size(F.json_object_keys(F.concat(F.lit('{"k":'), text, F.lit("}")))) == 1
    bare = F.regexp_replace(text, r'"(?:\\.|[^"\\])*"', "")
    return F.coalesce(wrapped & keyed & ~F.contains(bare, F.lit("'")), F.lit(False))


def json_fields(docs: DataFrame, col: str = "json") -> DataFrame:
    """Adds ``_doc`` (VARIANT or null when unparseable) and ``_kind`` (its type)."""
    doc = F.when(one_json_value(col), F.try_parse_json(col))
    return docs.withColumn("_doc", doc).withColumn("_kind", F.schema_of_variant("_doc"))


def person_json_adults(spark: SparkSession, data_dir: str, min_age: float = 20) -> DataFrame:
    """Names of people older than ``min_age`` from JSON objects with a string name and numeric age."""
    docs = json_fields(read_table(spark, data_dir, "person_json"))
    name_v = F.variant_get("_doc", "$.name", "variant")
    age_v = F.variant_get("_doc", "$.age", "variant")
    counted = docs.filter(
        F.col("_kind").startswith("OBJECT")
        & (F.schema_of_variant(name_v) == F.lit("STRING"))
        & F.schema_of_variant(age_v).rlike(_NUMERIC_VARIANT)
    ).select(
        "record_id",
        F.variant_get("_doc", "$.name", "string").alias("name"),
        F.variant_get("_doc", "$.age", "double").alias("age"),
    )
    return counted.filter(F.col("age") > min_age)


PERSON_JSON_ADULTS_SQL = """
SELECT record_id, json_extract_string(j, '$.name') AS name, CAST(json_extract(j, '$.age') AS DOUBLE) AS age
FROM (SELECT record_id, CASE WHEN json_valid(json) THEN json END AS j FROM person_json)
WHERE json_type(j) = 'OBJECT'
  AND json_type(j, '$.name') = 'VARCHAR'
  AND json_type(j, '$.age') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
  AND CAST(json_extract(j, '$.age') AS DOUBLE) > 20
"""


def person_json_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document as object, other valid JSON, or failed; count object keys.

    Objects with a repeated key are valid JSON but are not accepted as
    VARIANT values; their key list still reads, so they count as objects.
    """
    docs = json_fields(read_table(spark, data_dir, "person_json"))
    keys = F.when(one_json_value("json"), F.json_object_keys("json"))
    is_object = F.col("_kind").startswith("OBJECT") | (F.col("_doc").isNull() & keys.isNotNull())
    status = F.when(is_object, "object").when(F.col("_doc").isNotNull(), "other").otherwise("failed")
    return docs.select(
        "record_id",
        status.alias("status"),
        F.when(is_object, F.size(F.array_distinct(keys))).cast("int").alias("n_keys"),
    )


PERSON_JSON_CLASSIFY_SQL = """
SELECT record_id,
       CASE WHEN json_type(j) = 'OBJECT' THEN 'object' WHEN j IS NOT NULL THEN 'other' ELSE 'failed' END AS status,
       CASE WHEN json_type(j) = 'OBJECT' THEN CAST(len(list_distinct(json_keys(j))) AS INTEGER) END AS n_keys
FROM (SELECT record_id, CASE WHEN json_valid(json) THEN json END AS j FROM person_json)
"""


def read_staff(docs: DataFrame) -> DataFrame:
    """Name and age of staff documents, and ``fits``: whether a document has the declared types.

    A document fits if it is one JSON object whose name is a string and whose age is
    an integer; both may be null or missing. Of a repeated key the last value counts.
    """
    fields = F.from_json("json", "name variant, age variant")
    typed = docs.select("record_id", "json", fields.alias("f"), (one_json_value("json") & F.json_object_keys("json").isNotNull()).alias("object"))

    def fits(field: str, kind: str) -> Column:
        value = F.col(f"f.{field}")
        return value.isNull() | F.schema_of_variant(value).isin(kind, "VOID")

    ok = F.coalesce(F.col("object") & fits("name", "STRING") & fits("age", "BIGINT"), F.lit(False))
    return typed.select(
        "record_id",
        "json",
        ok.alias("fits"),
        F.when(ok, F.try_variant_get("f.name", "$", "string")).alias("name"),
        F.when(ok, F.try_variant_get("f.age", "$", "bigint")).alias("age"),
    )


def staff_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staff documents by a declared schema; save them as CSV, text lines and Parquet.

    Documents that don't fit go to a quarantine with their id and raw text.
    """
    folder = run_folder(spark, "staff_json_load")
    read_staff(read_table(spark, data_dir, "person_json")).write.parquet(posixpath.join(folder, "read"))
    staff = spark.read.parquet(posixpath.join(folder, "read"))
    staff.where("NOT fits").select("record_id", "json").write.parquet(posixpath.join(folder, "quarantine"))
    loaded = staff.where("fits").select("record_id", "name", "age")
    values = loaded.select("name", "age")
    files.write_csv_exact(values, posixpath.join(folder, "csv"))
    files.write_text_lines(values.select(F.to_json(F.struct("name", "age")).alias("value")), posixpath.join(folder, "text"))
    values.write.parquet(posixpath.join(folder, "parquet"))
    return loaded


STAFF_JSON_LOAD_SQL = """
SELECT record_id, json_extract_string(j, '$.name') AS name, CAST(json_extract_string(j, '$.age') AS BIGINT) AS age
FROM (SELECT record_id, CASE WHEN json_valid(json) THEN json END AS j FROM person_json)
WHERE json_type(j) = 'OBJECT' AND coalesce(json_type(j, '$.name'), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(json_type(j, '$.age'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
"""


def field_types(text: str | None) -> set[tuple[str, str]]:
    """Every field of a JSON object with its type, as (path, type); none if the text isn't one object.

    A path joins the keys from the top, each after a ``/``; in a key ``~`` is ``~0`` and
    ``/`` is ``~1``. Arrays aren't entered.
    """

    def refuse(name: str) -> None:
        raise ValueError(f"{name} isn't JSON")

    try:
        # Numbers only need their type, so that no size is too large.
        top = json.loads(text or "", parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=refuse)
    except (ValueError, RecursionError):
        return set()
    found, rest = set(), [("", top)] if isinstance(top, dict) else []
    while rest:
        above, fields = rest.pop()
        for key, value in fields.items():
            path = f"{above}/{key.replace('~', '~0').replace('/', '~1')}"
            found.add((path, JSON_TYPES[type(value)]))
            if isinstance(value, dict):
                rest.append((path, value))
    return found


def json_schema(docs: DataFrame, col: str = "json") -> DataFrame:
    """Fields of all JSON objects in a column at any depth: ``path``, ``json_type``, ``n_docs``.

    Each task counts its own fields, so the shuffle grows with the fields, not
    the documents. Texts that aren't one valid object, nulls included, are left out,
    as are objects nested thousands of levels deep.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = Counter(field for text in batch.column(0).to_pylist() for field in field_types(text))
            # An escape can name half a character, which no text can hold.
            paths = [path.encode("utf-8", "replace").decode() for path, _ in fields]
            columns = [pa.array(paths, pa.string()), pa.array([kind for _, kind in fields], pa.string()), pa.array([*fields.values()], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["path", "json_type", "n"])

    found = docs.select(col).mapInArrow(count, "path string, json_type string, n long")
    return found.groupBy("path", "json_type").agg(F.sum("n").alias("n_docs"))


def staff_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields that staff documents have, with their types and how many documents hold each."""
    return json_schema(read_table(spark, data_dir, "person_json"))
