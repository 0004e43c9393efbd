"""Tables over all field sources: one row per site and year, and an audit of the raw tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.functions.columns import clean_label
from quadrat.plans.bees import INGEST_BEE_SPECIMENS_SQL, parse_collection_date, valid_specimens
from quadrat.session import run_path
from quadrat.sources.tables import load_table


def iso_date(text: Column) -> Column:
    """A yyyy-MM-dd text as a date, else NULL."""
    return F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


PANEL_DDL = ("specimens bigint, taxa bigint, surveys bigint, mean_abundance double, watches bigint, visits bigint, "
             "loads bigint, mean_grains double, plots bigint, presence_rate double")


def site_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bee specimens, surveys, flower watches, pollen loads and plot detections per site and year.

    Every source is first reduced to one row per site and year, so only those rows
    meet.  The panel is written under the session's shared folder.  Records of an
    unknown site or without a readable date are left out; a source without records
    in a site's year gives 0 for counts and sums and NULL for means.
    """
    def distinct(name: str, key: str) -> DataFrame:
        return load_table(spark, data_dir, name).dropDuplicates([key])

    count = F.count(F.lit(1))
    visits = distinct("pollinator_visits", "visit_id").withColumn("visit_date", iso_date(F.col("visit_date")))
    parts = [
        (valid_specimens(spark, data_dir), "collected_on",
         {"specimens": count, "taxa": F.count_distinct("genus_species")}),
        (distinct("abundance_surveys", "survey_id"), "survey_date",
         {"surveys": count, "mean_abundance": F.avg("observed_abundance")}),
        (visits, "visit_date", {"watches": count, "visits": F.sum("visits")}),
        (distinct("pollen_loads", "load_id"), "sampled_on", {"loads": count, "mean_grains": F.avg("consp_grains")}),
        (distinct("presence_plots", "plot_id"), "surveyed_on", {"plots": count, "presence_rate": F.avg("presence")}),
    ]
    stacked = None
    for rows, day, measures in parts:
        part = (rows.where(F.col(day).isNotNull()).groupBy("site_id", F.year(day).alias("year"))
                .agg(*[m.alias(name) for name, m in measures.items()]))
        stacked = part if stacked is None else stacked.unionByName(part, allowMissingColumns=True)
    fields = [f.split() for f in PANEL_DDL.split(", ")]
    merged = stacked.groupBy("site_id", "year").agg(*[
        (F.max(c) if kind == "double" else F.coalesce(F.max(c), F.lit(0))).cast(kind).alias(c) for c, kind in fields])
    sites = load_table(spark, data_dir, "field_sites").select("site_id", "region", "nat1600")
    panel = merged.join(F.broadcast(sites), "site_id")  # a few thousand sites at most
    path = run_path(spark, "site_year_panel")
    panel.select("site_id", "year", "region", "nat1600", *[c for c, _ in fields]).write.parquet(path)
    return spark.read.parquet(path)


def field_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows, unknown sites, unreadable dates and the period covered, one row per raw table.

    All but ``total_rows`` and ``repeated_rows`` count each record once.  Tables
    without a site column have NULL for unknown sites.
    """
    by_id, label, day = F.col("site_id"), clean_label(F.col("site_name")), F.col
    sources = {
        "bee_specimens": ("specimen_id", label, parse_collection_date(day("date_text"))),
        "sediment_cores": ("subsample_id", None, parse_collection_date(day("date_collected"))),
        "abundance_surveys": ("survey_id", by_id, day("survey_date")),
        "presence_plots": ("plot_id", by_id, day("surveyed_on")),
        "pollinator_visits": ("visit_id", by_id, iso_date(day("visit_date"))),
        "pollen_loads": ("load_id", by_id, day("sampled_on")),
    }
    sites, out = load_table(spark, data_dir, "field_sites"), None
    for name, (key, site, date) in sources.items():
        rows = load_table(spark, data_dir, name).select(
            F.col(key).alias("_key"), date.alias("_day"), (F.lit(None) if site is None else site).alias("_site"))
        records = rows.groupBy("_key").agg(F.count(F.lit(1)).alias("_rows"), F.min("_day").alias("_day"),
                                           F.min("_site").alias("_site"))
        unknown = F.lit(None)
        if site is not None:
            known = sites.select(site.alias("_site"), F.lit(1).alias("_known")).dropDuplicates(["_site"])
            records, unknown = records.join(F.broadcast(known), "_site", "left"), F.count_if(F.col("_known").isNull())
        part = records.agg(
            F.lit(name).alias("table_name"), F.coalesce(F.sum("_rows"), F.lit(0)).alias("total_rows"),
            F.count(F.lit(1)).alias("records"), (F.coalesce(F.sum("_rows"), F.lit(0)) - F.count(F.lit(1))).alias("repeated_rows"),
            unknown.cast("bigint").alias("unknown_site"), F.count_if(F.col("_day").isNull()).alias("undated"),
            F.min("_day").alias("first_date"), F.max("_day").alias("last_date"))
        out = part if out is None else out.unionByName(part)
    return out


SITE_YEAR_PANEL_SQL = f"""
WITH bees AS (SELECT site_id, year(collected_on) AS year, count(*) AS specimens, count(DISTINCT genus_species) AS taxa
              FROM ({INGEST_BEE_SPECIMENS_SQL}) GROUP BY ALL),
surveys AS (SELECT site_id, year(survey_date) AS year, count(*) AS surveys, avg(observed_abundance) AS mean_abundance
            FROM (SELECT DISTINCT survey_id, site_id, survey_date, observed_abundance FROM abundance_surveys) GROUP BY ALL),
watches AS (SELECT site_id, year(TRY_CAST(visit_date AS DATE)) AS year, count(*) AS watches, sum(visits) AS visits
            FROM (SELECT DISTINCT visit_id, site_id, visit_date, visits FROM pollinator_visits) GROUP BY ALL),
loads AS (SELECT site_id, year(sampled_on) AS year, count(*) AS loads, avg(consp_grains) AS mean_grains
          FROM pollen_loads GROUP BY ALL),
plots AS (SELECT site_id, year(surveyed_on) AS year, count(*) AS plots, avg(presence) AS presence_rate
          FROM presence_plots GROUP BY ALL),
years AS (SELECT site_id, year FROM bees UNION SELECT site_id, year FROM surveys UNION SELECT site_id, year FROM watches
          UNION SELECT site_id, year FROM loads UNION SELECT site_id, year FROM plots)
SELECT site_id, CAST(year AS INTEGER) AS year, region, nat1600, coalesce(specimens, 0) AS specimens,
       coalesce(taxa, 0) AS taxa, coalesce(surveys, 0) AS surveys, mean_abundance, coalesce(watches, 0) AS watches,
       CAST(coalesce(visits, 0) AS BIGINT) AS visits, coalesce(loads, 0) AS loads, mean_grains,
       coalesce(plots, 0) AS plots, presence_rate
FROM years JOIN field_sites USING (site_id) LEFT JOIN bees USING (site_id, year) LEFT JOIN surveys USING (site_id, year)
LEFT JOIN watches USING (site_id, year) LEFT JOIN loads USING (site_id, year) LEFT JOIN plots USING (site_id, year)
WHERE year IS NOT NULL
"""

_DATED = ("CASE WHEN regexp_matches({0}, '/[0-9]{{4}}$') THEN TRY_STRPTIME({0}, '%m/%d/%Y') "
          "ELSE TRY_STRPTIME({0}, '%m/%d/%y') END::DATE")
_LABEL = "lower(trim(regexp_replace(site_name, '\\s+', ' ', 'g')))"

FIELD_DATA_AUDIT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS table_name, any_value(total) AS total_rows, count(*) AS records, any_value(total) - count(*) AS repeated_rows,
       {f"count(*) FILTER (WHERE site NOT IN (SELECT {site} FROM field_sites))" if site else "CAST(NULL AS BIGINT)"} AS unknown_site,
       count(*) FILTER (WHERE day IS NULL) AS undated, min(day) AS first_date, max(day) AS last_date
FROM (SELECT DISTINCT ON ({key}) {site or "NULL"} AS site, {day} AS day, (SELECT count(*) FROM {name}) AS total FROM {name})"""
    for name, key, site, day in [
        ("bee_specimens", "specimen_id", _LABEL, _DATED.format("date_text")),
        ("sediment_cores", "subsample_id", "", _DATED.format("date_collected")),
        ("abundance_surveys", "survey_id", "site_id", "survey_date"),
        ("presence_plots", "plot_id", "site_id", "surveyed_on"),
        ("pollinator_visits", "visit_id", "site_id", "TRY_CAST(visit_date AS DATE)"),
        ("pollen_loads", "load_id", "site_id", "sampled_on")])
