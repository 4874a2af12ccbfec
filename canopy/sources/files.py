"""Text files of records: feature files to score and exports of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.functions.channels import FEATURES, FILE_NAMES

#: Types of the columns that say what a feature record belongs to.
RECORD_KEYS = {"site_id": T.LongType(), "cycle_ts": T.TimestampType()}
#: Instants in feature files, to the microsecond.
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]"


def read_feature_file(spark: SparkSession, path: str, names: dict[str, str] = FILE_NAMES) -> DataFrame:
    """Feature records from CSV files with one header: their keys and the channels in model order.

    Columns are matched by header name, whatever their order. A channel that the
    file lacks is null, other columns are ignored, and so are values that are
    not numbers. Files whose headers differ are an error.
    """
    header = spark.read.option("header", True).csv(path).columns
    kinds = RECORD_KEYS | {name: T.DoubleType() for name in names}
    schema = T.StructType([T.StructField(name, kinds.get(name.strip(), T.StringType())) for name in header])
    rows = spark.read.schema(schema).csv(path, header=True, enforceSchema=False, timestampFormat=INSTANT_FORMAT)
    held = {names.get(name.strip(), name.strip()): F.col(f"`{name}`") for name in header}
    column = lambda name, kind: held.get(name, F.lit(None)).cast(kind).alias(name)
    return rows.select(*[column(name, kind) for name, kind in RECORD_KEYS.items()], *[column(c, "double") for c in FEATURES])


def read_reading_export(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text export of readings (id; codigo_sensor; valor; timestamp_leitura), all as text but the id.

    Fields may hold separators, quotes and line breaks, so a file is read by one
    task. Cut large exports into several files.
    """
    schema = "id bigint, sensor_code string, value string, ts string"
    return spark.read.schema(schema).csv(path, sep=";", header=True, quote='"', escape='"', multiLine=True)
