"""Headed CSV export and import that round-trips every value.

Quoting follows RFC 4180: fields holding the delimiter, a quote or a line
break are quoted and inner quotes doubled. NULL (and NaN, which is missing) is
an empty field, an empty string is a quoted empty field. Leading and trailing
blanks are kept, timestamps keep their microseconds, and doubles are written
in their shortest exact form, so reading back with the declared schema gives
the same rows.

Files without a declared schema are read as strings first. What stands for a
missing value is recognised, quoted or not, and one aggregation over all fields
settles the type of every column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.sources.tables import nan_as_null

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

#: Fields that stand for a missing value, like empty ones. Case and blanks count.
MISSING = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

_WHOLE = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(?i:inf|infinity)$"

_NULL_MARK = "\u0000"

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False, missing: str = "") -> str:
    """Replace ``path`` with ``df`` as headed CSV (one file only on request); ``missing`` stands for NULL."""
    out = nan_as_null(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**_COMMON | {"nullValue": missing}).csv(path)
    return path


def spans_lines(spark: SparkSession, path: str) -> bool:
    """Whether some field may go on in the next line: a line with an odd number of quotes opens or closes one."""
    quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    return not spark.read.text(path).filter(quotes % 2 == 1).isEmpty()


def _reader(spark: SparkSession, path: str, multi_line: bool | None) -> DataFrameReader:
    if multi_line is None:
        multi_line = spans_lines(spark, path)
    reader = spark.read.options(**_COMMON).option("multiLine", str(multi_line).lower()).option("mode", "FAILFAST")
    # The parser hands back its null marker for an unquoted empty field and the
    # empty value for a quoted one; a marker that cannot occur in text keeps
    # NULL and the empty string apart.
    return reader.option("nullValue", _NULL_MARK).option("emptyValue", "")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None, multi_line: bool | None = None) -> DataFrame:
    """Read headed CSV written by :func:`write_csv` (or any RFC 4180 file).

    With a declared ``schema`` a field that does not parse fails the read, and
    only an unquoted empty field is missing. Without one, :func:`settle_columns`
    recognises missing values and chooses the types.

    Large files are split over many tasks unless a quoted field holds a line
    break, which is looked up first; ``multi_line`` states it instead. A file with
    such fields is read by one task, so large tables with free text are best
    delivered as several files. Blank lines are skipped.
    """
    if schema is None:
        return settle_columns(read_fields(spark, path, multi_line))[0]
    return _reader(spark, path, multi_line).schema(schema).csv(path)


def read_fields(spark: SparkSession, path: str, multi_line: bool | None = None) -> DataFrame:
    """Every field of headed CSV files as the string that it holds."""
    return _reader(spark, path, multi_line).csv(path)


@dataclass(frozen=True)
class SettledColumn:
    """What the fields of one CSV column turned out to be."""

    name: str
    data_type: str
    n_rows: int
    n_missing: int


def known_field(name: str) -> Column:
    """The field, or NULL if it is empty or stands for a missing value."""
    field = F.col(f"`{name}`")
    return F.when((field != "") & ~field.isin(*MISSING), field)


def settle_columns(fields: DataFrame) -> tuple[DataFrame, list[SettledColumn]]:
    """Columns of strings with missing values as NULL and each column in its own type, and what was found.

    A column is ``bigint`` if all its values are whole numbers that fit, else
    ``double`` if all are numbers, else ``string``; without any value it is
    ``double``. All columns are settled in one pass over the data.
    """
    stats = [F.count(F.lit(1)).alias("n")]
    for i, name in enumerate(fields.columns):
        value = known_field(name)
        whole = value.rlike(_WHOLE) & value.try_cast("bigint").isNotNull()
        stats += [F.count(value).alias(f"known_{i}"), F.count_if(whole).alias(f"whole_{i}"), F.count_if(value.rlike(_NUMBER)).alias(f"number_{i}")]
    found = fields.agg(*stats).first()
    settled = []
    for i, name in enumerate(fields.columns):
        known = found[f"known_{i}"]
        kind = "bigint" if known and found[f"whole_{i}"] == known else "double" if found[f"number_{i}"] == known else "string"
        settled.append(SettledColumn(name, kind, found["n"], found["n"] - known))
    return fields.select(*[known_field(c.name).cast(c.data_type).alias(c.name) for c in settled]), settled
