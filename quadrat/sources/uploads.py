"""Survey uploads: text files in three layouts, read into one typed table.

Crews send comma-separated, tab-separated and blank-separated files, each layout with a header line and its own
column order.  ``NA`` stands for a missing value, except in text columns.  In the first two layouts, text with
separators, quotes or line breaks is quoted, with inner quotes doubled.  In the third, text is a JSON string, which
keeps every record on one line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from quadrat.operators.rank import materialize
from quadrat.sources.tables import SCHEMAS

_KEY = ["survey_id", "site_id", "survey_date"]
_CLIMATE = ["mean_annual_temp", "mean_summer_temp", "annual_precipitation", "summer_precipitation"]
_REST = ["effort_minutes", "observed_abundance", "distance_to_edge", "total_edge"]
# Separator and column order of each layout; its files lie in a folder of that name.
LAYOUTS = {
    "comma": (",", [*_KEY, "observer", *_REST, *_CLIMATE, "uploaded_at"]),
    "tab": ("\t", ["uploaded_at", "observer", *_KEY, *_CLIMATE, *_REST]),
    "blank": (None, [*_CLIMATE, *_REST, "uploaded_at", *_KEY, "observer"]),
}
QUOTING = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
           "ignoreTrailingWhiteSpace": "false"}
_FIELD = r'"(?:[^"\\]++|\\.)*+"|[^\s"]++'


def read_fields(spark: SparkSession, folder: str, layout: str) -> DataFrame:
    """All fields of one layout's files as text, with ``file`` and, for lines that don't fit the layout, ``line``."""
    sep, names = LAYOUTS[layout]
    file = F.col("_metadata.file_path").alias("file")
    if sep:
        schema = StructType()
        for c in [*names, "line"]:
            schema = schema.add(c, StringType())
        return (spark.read.schema(schema).options(**QUOTING, sep=sep, multiLine="true", mode="PERMISSIVE",
                                                  columnNameOfCorruptRecord="line")
                .csv(f"{folder}/{layout}").select(*names, "line", file))
    lines = (spark.read.option("lineSep", "\n").text(f"{folder}/{layout}").select("value", file)
             .withColumn("_fields", F.regexp_extract_all("value", F.lit(_FIELD), F.lit(0)))
             .where((F.size("_fields") > 0) & (F.col("_fields") != F.array(*[F.lit(c) for c in names]))))
    fits = (F.size("_fields") == len(names)) & (F.trim(F.regexp_replace("value", _FIELD, "")) == "")
    field = lambda i: F.get("_fields", F.lit(i))
    text = lambda f: F.when(f.startswith('"'), F.from_json(F.concat(F.lit("["), f, F.lit("]")), "array<string>")[0]).otherwise(f)
    return lines.select(*[text(field(i)).alias(c) for i, c in enumerate(names)],
                        F.when(~fits, F.col("value")).alias("line"), "file")


def read_survey_uploads(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the uploads below ``folder``; returns the surveys and the lines set aside.

    Surveys have the declared types and one row per survey_id, however often and in whichever
    layouts a survey arrived.  A line with too few or too many fields, a field that isn't of its
    type, or no survey_id is set aside with its layout and file name, and never stops the load.
    """
    schema, parts = StructType.fromDDL(SCHEMAS["abundance_surveys"]), None
    for layout in LAYOUTS:
        raw = read_fields(spark, folder, layout)
        typed, good = [], F.col("line").isNull() & F.col("survey_id").isNotNull() & (F.col("survey_id") != "NA")
        for f in schema.fields:
            value = F.coalesce(f.name, F.lit(""))  # the reader gives empty text as null
            if not isinstance(f.dataType, StringType):
                value = F.when(F.col(f.name) != "NA", F.col(f.name).try_cast(f.dataType))
                good = good & F.coalesce((F.col(f.name) == "NA") | value.isNotNull(), F.lit(False))
            typed.append(value.alias(f.name))
        whole = F.coalesce("line", F.to_json(F.struct(*schema.names)))
        part = raw.select(*typed, F.lit(layout).alias("layout"), "file", F.when(~good, whole).alias("line"))
        parts = part if parts is None else parts.unionByName(part)
    read = materialize(parts)  # both results come from one reading of the files
    surveys = read.where("line is null").select(*schema.names).dropDuplicates(["survey_id"])
    return surveys, read.where("line is not null").select("layout", "file", "line")
