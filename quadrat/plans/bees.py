"""Bee specimen jobs: validation, cleaning and the counts built on it.

Raw specimen records are keyed in by field crews: some twice, some with a
site name that differs from the site list by case or blanks, some with a
collection date that cannot be read.  ``valid_specimens`` is the single
definition of a usable record that every bee job shares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrat.functions.columns import clean_label, clean_text
from quadrat.operators.linear import ols
from quadrat.plans.common import small_frame
from quadrat.session import run_path
from quadrat.sources.tables import load_table

SPECIMEN_COLUMNS = ["specimen_id", "site_id", "collected_on", "genus_species", "sex", "method",
                    "round", "collector", "entered_at"]


def parse_collection_date(text: Column) -> Column:
    """Month/day/year text as a date: M/d/yy (20yy) or M/d/yyyy, else NULL."""
    short = text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$")
    long = text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
    return (F.when(short, F.try_to_date(text, "M/d/yy"))
            .when(long, F.try_to_date(text, "M/d/yyyy")))


def taxon_name(c: Column) -> Column:
    """'Genus species' with blanks collapsed, genus capitalised, the rest lower case."""
    t = clean_text(c)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def site_lookup(sites: DataFrame) -> DataFrame:
    """Site list keyed by the normalised name.

    The site list is a bounded dimension (a few thousand sites), so it is
    broadcast to the specimen scan instead of shuffling the specimens.
    """
    return F.broadcast(sites.select(clean_label(F.col("site_name")).alias("_site_key"), "site_id"))


def classified_specimens(specimens: DataFrame, sites: DataFrame) -> DataFrame:
    """Every raw record with its cleaned fields and a ``reason`` (NULL when valid)."""
    raw = specimens.withColumn("_site_key", clean_label(F.col("site_name")))
    joined = raw.join(site_lookup(sites), "_site_key", "left")
    sex = F.upper(F.trim(F.col("sex")))
    return joined.select(
        "specimen_id",
        "site_id",
        parse_collection_date(F.col("date_text")).alias("collected_on"),
        taxon_name(F.col("genus_species")).alias("genus_species"),
        F.when(sex.isin("F", "M"), sex).alias("sex"),
        F.lower(F.trim(F.col("method"))).alias("method"),
        "round",
        "collector",
        "entered_at",
        F.trim(F.col("genus")).alias("genus"),
        "site_name",
        "date_text",
    ).withColumn(
        "reason",
        F.when(F.col("site_id").isNull(), F.lit("unknown_site"))
        .when(F.col("collected_on").isNull(), F.lit("bad_date")),
    )


def valid_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct valid specimen, with cleaned fields (plus trimmed ``genus``)."""
    c = classified_specimens(load_table(spark, data_dir, "bee_specimens"),
                             load_table(spark, data_dir, "field_sites"))
    return c.where(F.col("reason").isNull()).dropDuplicates(["specimen_id"]).drop("reason")


def ingest_specimens(specimens: DataFrame, sites: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the clean specimen table and the quarantine under ``out_dir``.

    Both are replaced as a whole on every run, so a rerun or a restart after
    a failure leaves exactly the table one clean run would.  Returns the two
    table paths.
    """
    c = classified_specimens(specimens, sites).dropDuplicates(["specimen_id"])
    clean_path = f"{out_dir}/specimens"
    quarantine_path = f"{out_dir}/quarantine"
    (c.where(F.col("reason").isNull()).select(*SPECIMEN_COLUMNS)
     .repartition("specimen_id").write.mode("overwrite").parquet(clean_path))
    (c.where(F.col("reason").isNotNull())
     .select("specimen_id", "site_name", "date_text", "genus_species", "sex", "method", "round",
             "collector", "entered_at", "reason")
     .write.mode("overwrite").parquet(quarantine_path))
    return clean_path, quarantine_path


def ingest_bee_specimens(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and deduplicate raw specimens into a keyed table; returns that table.

    The tables go to ``out_dir``, by default a folder under the session's
    checkpoint folder.
    """
    out_dir = out_dir or run_path(spark, "bee_specimens_ingest")
    clean_path, _ = ingest_specimens(load_table(spark, data_dir, "bee_specimens"),
                                     load_table(spark, data_dir, "field_sites"), out_dir)
    return spark.read.parquet(clean_path).select(*SPECIMEN_COLUMNS)


def specimens_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_specimens(spark, data_dir).groupBy("site_id").agg(F.count(F.lit(1)).alias("specimens"))


def bee_site_landcover_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the number of valid specimens per site on the site's natural cover."""
    sites = load_table(spark, data_dir, "field_sites").select("site_id", "nat1600")
    per_site = (specimens_per_site(spark, data_dir).withColumnRenamed("specimens", "bee_number")
                .join(F.broadcast(sites), "site_id", "left").where(F.col("nat1600").isNotNull()))
    fit = ols(per_site, "bee_number", ["nat1600"])
    rows = fit.coefficient_rows()
    for r in rows:
        r.update(n=fit.n, r_squared=fit.r_squared, adj_r_squared=fit.adj_r_squared)
    return small_frame(spark, rows, "term string, estimate double, std_error double, t_value double, "
                       "p_value double, n bigint, r_squared double, adj_r_squared double")


def top_sites_by_specimens(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` sites with the most valid specimens (ties by site id)."""
    names = load_table(spark, data_dir, "field_sites").select("site_id", "site_name")
    top = specimens_per_site(spark, data_dir).orderBy(F.desc("specimens"), F.asc("site_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("specimens"), F.asc("site_id"))))
    return ranked.join(F.broadcast(names), "site_id", "left").select(
        F.col("rank").cast("int"), "site_id", "site_name", "specimens")


def site_taxon_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimens and distinct cleaned taxa per site."""
    return valid_specimens(spark, data_dir).groupBy("site_id").agg(
        F.count(F.lit(1)).alias("specimens"), F.count_distinct("genus_species").alias("taxa"))


def specimens_by_site_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimens, females and the female share among sexed specimens per site and round."""
    v = valid_specimens(spark, data_dir)
    sexed = F.sum(F.when(F.col("sex").isNotNull(), 1).otherwise(0))
    females = F.sum(F.when(F.col("sex") == "F", 1).otherwise(0))
    return v.groupBy("site_id", "round").agg(
        F.count(F.lit(1)).alias("specimens"),
        females.cast("bigint").alias("females"),
        F.try_divide(females.cast("double"), sexed.cast("double")).alias("share_female"))


def crosstab_complete(df: DataFrame, row: str, col: str, value: str = "n") -> DataFrame:
    """Two-way counts with every observed row level paired with every observed column level.

    The counts are pivoted wide (the column levels become columns, empty cells
    0) and unpivoted back, so the level grid is formed without a cross join.
    """
    wide = df.groupBy(row).pivot(col).count().fillna(0)
    levels = [c for c in wide.columns if c != row]
    long = wide.unpivot([row], [f"`{c}`" for c in levels], col, value) if levels else None
    if long is None:
        return df.sparkSession.createDataFrame([], f"{row} string, {col} string, {value} bigint")
    return long.select(row, col, F.col(value).cast("bigint").alias(value))


def sex_method_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimens by cleaned method and sex ('unknown' for NULL), empty cells as 0."""
    v = valid_specimens(spark, data_dir).select(
        "method", F.coalesce(F.col("sex"), F.lit("unknown")).alias("sex"))
    return crosstab_complete(v, "method", "sex", "specimens")


def genus_year_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by genus and collection year, with genus, year and grand totals."""
    v = valid_specimens(spark, data_dir).select("genus", F.year("collected_on").alias("year"))
    cube = v.cube("genus", "year").agg(F.count(F.lit(1)).alias("specimens"),
                                        F.grouping_id("genus", "year").alias("_g"))
    kind = (F.when(F.col("_g") == 0, "cell").when(F.col("_g") == 1, "genus_total")
            .when(F.col("_g") == 2, "year_total").otherwise("grand_total"))
    return cube.select(kind.alias("kind"), "genus", F.col("year").cast("int"), "specimens")


def factor_level_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted taxon levels with 1-based integer codes (code 1 is the baseline) and counts.

    The level table has one row per distinct taxon, a small dimension, so the
    global ordering window runs over that table only.
    """
    counts = valid_specimens(spark, data_dir).groupBy(F.col("genus_species").alias("level")).agg(
        F.count(F.lit(1)).alias("specimens"))
    return counts.select("level", F.row_number().over(Window.orderBy("level")).cast("int").alias("code"),
                         "specimens")


# DuckDB SQL stating what the jobs above return, over views named like the tables; the tests compare the two.

VALID_SPECIMENS_CTE = r"""
site_keys AS (
  SELECT site_id, site_name AS site_label, lower(trim(regexp_replace(site_name, '\s+', ' ', 'g'))) AS k
  FROM field_sites
), classified AS (
  SELECT b.specimen_id, s.site_id, b.round, b.collector, b.entered_at, trim(b.genus) AS genus,
    upper(substr(trim(regexp_replace(b.genus_species, '\s+', ' ', 'g')), 1, 1))
      || lower(substr(trim(regexp_replace(b.genus_species, '\s+', ' ', 'g')), 2)) AS genus_species,
    CASE WHEN upper(trim(b.sex)) IN ('F', 'M') THEN upper(trim(b.sex)) END AS sex,
    lower(trim(b.method)) AS method,
    CASE
      WHEN regexp_full_match(b.date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN
        try_strptime(split_part(b.date_text, '/', 1) || '/' || split_part(b.date_text, '/', 2) || '/'
          || CAST(2000 + CAST(split_part(b.date_text, '/', 3) AS INTEGER) AS VARCHAR), '%m/%d/%Y')::DATE
      WHEN regexp_full_match(b.date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
        try_strptime(b.date_text, '%m/%d/%Y')::DATE
    END AS collected_on
  FROM bee_specimens b
  LEFT JOIN site_keys s ON lower(trim(regexp_replace(b.site_name, '\s+', ' ', 'g'))) = s.k
), valid AS (
  SELECT DISTINCT ON (specimen_id) * FROM classified
  WHERE site_id IS NOT NULL AND collected_on IS NOT NULL
)
"""

INGEST_BEE_SPECIMENS_SQL = "WITH " + VALID_SPECIMENS_CTE + """
SELECT specimen_id, site_id, collected_on, genus_species, sex, method, round, collector, entered_at
FROM valid
"""

TOP_SITES_BY_SPECIMENS_SQL = "WITH " + VALID_SPECIMENS_CTE + """
, per_site AS (SELECT site_id, count(*) AS specimens FROM valid GROUP BY site_id)
SELECT CAST(row_number() OVER (ORDER BY p.specimens DESC, p.site_id) AS INTEGER) AS rank,
       p.site_id, f.site_name, p.specimens
FROM per_site p JOIN field_sites f USING (site_id)
ORDER BY rank LIMIT 20
"""

SITE_TAXON_RICHNESS_SQL = "WITH " + VALID_SPECIMENS_CTE + """
SELECT site_id, count(*) AS specimens, count(DISTINCT genus_species) AS taxa FROM valid GROUP BY site_id
"""

SPECIMENS_BY_SITE_ROUND_SQL = "WITH " + VALID_SPECIMENS_CTE + """
SELECT site_id, round, count(*) AS specimens, count(*) FILTER (WHERE sex = 'F') AS females,
  CASE WHEN count(sex) > 0 THEN (count(*) FILTER (WHERE sex = 'F'))::DOUBLE / count(sex) END AS share_female
FROM valid GROUP BY site_id, round
"""

SEX_METHOD_CROSSTAB_SQL = "WITH " + VALID_SPECIMENS_CTE + """
, v AS (SELECT method, coalesce(sex, 'unknown') AS sex FROM valid)
SELECT m.method, s.sex, count(v.method) AS specimens
FROM (SELECT DISTINCT method FROM v) m CROSS JOIN (SELECT DISTINCT sex FROM v) s
LEFT JOIN v ON v.method = m.method AND v.sex = s.sex
GROUP BY m.method, s.sex
"""

GENUS_YEAR_MARGINS_SQL = "WITH " + VALID_SPECIMENS_CTE + """
SELECT CASE grouping(genus, yr) WHEN 0 THEN 'cell' WHEN 1 THEN 'genus_total' WHEN 2 THEN 'year_total'
            ELSE 'grand_total' END AS kind,
       genus, yr AS year, count(*) AS specimens
FROM (SELECT genus, CAST(year(collected_on) AS INTEGER) AS yr FROM valid)
GROUP BY CUBE (genus, yr)
"""

FACTOR_LEVEL_CODES_SQL = "WITH " + VALID_SPECIMENS_CTE + """
SELECT genus_species AS level,
       CAST(row_number() OVER (ORDER BY genus_species COLLATE "C") AS INTEGER) AS code,
       count(*) AS specimens
FROM valid GROUP BY genus_species
"""
