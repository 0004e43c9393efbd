"""Typed loading of the field-survey tables.

Every table is read with a declared schema, so a file whose columns drift
fails loudly instead of being silently re-typed.  Floating NaN values are
turned into SQL NULL on the way in: downstream statistics treat both as
missing, and Spark aggregates would otherwise propagate NaN.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

SCHEMAS: dict[str, str] = {
    "field_sites": (
        "site_id BIGINT, site_name STRING, region STRING, easting DOUBLE, northing DOUBLE, "
        "lon DOUBLE, lat DOUBLE, nat1600 DOUBLE, total_edge DOUBLE, established_on DATE"
    ),
    "bee_specimens": (
        "specimen_id BIGINT, site_name STRING, genus STRING, species STRING, genus_species STRING, "
        "sex STRING, round BIGINT, method STRING, date_text STRING, collector STRING, "
        "entered_at TIMESTAMP, notes STRING"
    ),
    "sediment_cores": (
        "subsample_id STRING, sample_id STRING, date_collected STRING, date_processed STRING, "
        "processor STRING, farm STRING, sample_location STRING, point_on_sandbar STRING, "
        "inshore_or_offshore STRING, time_point STRING, replicate BIGINT, time_of_day STRING, "
        "size_class STRING, subsample DOUBLE, nematode BIGINT, annelid BIGINT, clam BIGINT, "
        "hsc_egg BIGINT, gastropod BIGINT, copepod BIGINT, ostracod BIGINT, foraminifera BIGINT, "
        "empty_oyster BIGINT, single_clam_valve BIGINT, empty_gastropod BIGINT, "
        "empty_ostracod BIGINT, exoskeleton BIGINT, isopod BIGINT, amphipod BIGINT, "
        "unknown_star_organism BIGINT, unknown BIGINT, notes_during_collection STRING, "
        "notes_during_processing STRING"
    ),
    "abundance_surveys": (
        "survey_id BIGINT, site_id BIGINT, survey_date DATE, observer STRING, effort_minutes DOUBLE, "
        "observed_abundance BIGINT, mean_annual_temp DOUBLE, mean_summer_temp DOUBLE, "
        "annual_precipitation DOUBLE, summer_precipitation DOUBLE, distance_to_edge DOUBLE, "
        "total_edge DOUBLE, uploaded_at TIMESTAMP"
    ),
    "presence_plots": (
        "plot_id BIGINT, site_id BIGINT, subsite BIGINT, easting DOUBLE, northing DOUBLE, "
        "presence BIGINT, pprim_ssite DOUBLE, psec_ssite DOUBLE, pdens_1km DOUBLE, surveyed_on DATE"
    ),
    "species_traits": (
        "species_id BIGINT, class_name STRING, order_name STRING, family_name STRING, genus STRING, "
        "species STRING, common_name STRING, litter_or_clutch_size_n DOUBLE, "
        "litters_or_clutches_per_y DOUBLE, adult_body_mass_g DOUBLE, maximum_longevity_y DOUBLE, "
        "female_maturity_d DOUBLE, male_maturity_d DOUBLE, gestation_d DOUBLE, weaning_d DOUBLE, "
        "incubation_d DOUBLE, fledging_age_d DOUBLE, egg_mass_g DOUBLE, "
        "birth_or_hatching_weight_g DOUBLE, adult_svl_cm DOUBLE, female_svl_cm DOUBLE, "
        "weaning_weight_g DOUBLE, no_sex_svl_cm DOUBLE"
    ),
    "pollinator_visits": (
        "visit_id BIGINT, site_id BIGINT, visit_date STRING, observer STRING, bee_taxon STRING, "
        "visits BIGINT, minutes_observed DOUBLE"
    ),
    "pollen_loads": (
        "load_id BIGINT, pollinator_id STRING, plant_sp STRING, consp_grains BIGINT, "
        "heterosp_grains BIGINT, stigmas_examined BIGINT, site_id BIGINT, sampled_on DATE"
    ),
    "posterior_draws": (
        "run_id BIGINT, model_name STRING, parameter STRING, chain BIGINT, iteration BIGINT, value DOUBLE"
    ),
}


def schema_of(name: str) -> StructType:
    """The declared StructType of a named table."""
    return StructType.fromDDL(SCHEMAS[name])


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.nanvl(c, F.lit(None).cast("double"))


def normalize_missing(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating column of ``df``."""
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    if not floats:
        return df
    return df.withColumns({name: nan_to_null(F.col(f"`{name}`")) for name in floats})


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema, NaN as NULL.

    Tables without a declared schema are read with the file's own schema.
    """
    path = os.path.join(data_dir, f"{name}.parquet")
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return normalize_missing(reader.parquet(path))
