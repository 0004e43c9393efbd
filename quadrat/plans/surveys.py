"""Abundance survey jobs: least-squares models, analysis of variance and summaries.

The survey frame is the set of distinct surveys complete in the six climate
and edge covariates, with the response y = ln(1 + observed_abundance).  Every
fit on it reads the frame through Gram aggregates; per-survey outputs are
column expressions over the frame, never collected.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.functions import distributions as D
from quadrat.functions.columns import norm_ppf
from quadrat.operators.anova import CellModel, cell_stats
from quadrat.operators.gram import column_means, gram
from quadrat.operators.linear import ols, ols_from_gram, sweep_solve
from quadrat.operators.rank import positions
from quadrat.operators.summaries import (bin_column, box_stats, describe_columns, one_way_anova,
                                         one_way_moments, quantile_breaks)
from quadrat.plans.common import small_frame
from quadrat.sources.tables import load_table

COVARIATES = ["mean_annual_temp", "mean_summer_temp", "annual_precipitation", "summer_precipitation",
              "distance_to_edge", "total_edge"]

COEF_DDL = ("term string, estimate double, std_error double, t_value double, p_value double, "
            "ci_low double, ci_high double")


def distinct_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per survey_id (repeated uploads are identical rows)."""
    return load_table(spark, data_dir, "abundance_surveys").dropDuplicates(["survey_id"])


def with_log_abundance(df: DataFrame) -> DataFrame:
    return df.withColumn("y", F.log1p(F.col("observed_abundance").cast("double")))


def survey_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct surveys complete in all six covariates, with y = ln(1 + abundance).

    The completeness filter runs before the de-duplicating shuffle, so
    incomplete rows are never shuffled.
    """
    raw = load_table(spark, data_dir, "abundance_surveys").dropna(subset=COVARIATES)
    return with_log_abundance(raw.dropDuplicates(["survey_id"]))


def surveys_with_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct surveys with the region of their site (sites are a small, broadcast dimension)."""
    sites = load_table(spark, data_dir, "field_sites").select("site_id", "region")
    return with_log_abundance(distinct_surveys(spark, data_dir)).join(F.broadcast(sites), "site_id")


def _persist(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def fit_survey_ols(frame: DataFrame, predictors=COVARIATES):
    return ols(frame, "y", list(predictors))


# ----------------------------------------------------------------- regression jobs

def abundance_ols_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiple regression of log abundance on the six covariates, full coefficient table."""
    frame = _persist(survey_frame(spark, data_dir).select("y", *COVARIATES))
    fit = fit_survey_ols(frame)
    frame.unpersist()
    rows = fit.coefficient_rows()
    for r in rows:
        r.update(r_squared=fit.r_squared, adj_r_squared=fit.adj_r_squared, f_value=fit.f_value,
                 f_p_value=fit.f_p_value, sigma=fit.sigma, n=fit.n)
    return small_frame(spark, rows, COEF_DDL + ", r_squared double, adj_r_squared double, f_value double, "
                       "f_p_value double, sigma double, n bigint")


def ols_prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted log abundance with 95% confidence and prediction intervals per survey."""
    frame = survey_frame(spark, data_dir)
    fit = fit_survey_ols(frame.select("y", *COVARIATES))
    t = D.t_ppf(0.975, fit.df_resid)
    scored = frame.select("survey_id", fit.fitted_col().alias("fitted"), fit.se_fit_col().alias("se_fit"))
    return scored.select(
        "survey_id", "fitted", "se_fit",
        (F.col("fitted") - t * F.col("se_fit")).alias("conf_low"),
        (F.col("fitted") + t * F.col("se_fit")).alias("conf_high"),
        (F.col("fitted") - t * F.sqrt(F.col("se_fit") ** 2 + F.lit(fit.sigma2))).alias("pred_low"),
        (F.col("fitted") + t * F.sqrt(F.col("se_fit") ** 2 + F.lit(fit.sigma2))).alias("pred_high"),
    )


def ols_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual, standardised residual, scale-location, leverage and Cook's distance per survey."""
    frame = survey_frame(spark, data_dir)
    fit = fit_survey_ols(frame.select("y", *COVARIATES))
    p = fit.rank
    out = frame.select(
        "survey_id", (F.col("y") - fit.fitted_col()).alias("residual"), fit.quad_col().alias("leverage"))
    std = F.col("residual") / (F.lit(fit.sigma) * F.sqrt(1.0 - F.col("leverage")))
    out = out.withColumn("std_residual", std)
    return out.select(
        "survey_id", "residual", "std_residual", F.sqrt(F.abs(F.col("std_residual"))).alias("scale_location"),
        "leverage",
        (F.col("std_residual") ** 2 * F.col("leverage") / (p * (1.0 - F.col("leverage")))).alias("cooks_distance"))


def standardized_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slopes in z-score units of each covariate and of the response."""
    frame = _persist(survey_frame(spark, data_dir).select("y", *COVARIATES))
    fit = fit_survey_ols(frame)
    sds = describe_columns(frame, ["y", *COVARIATES])
    frame.unpersist()
    sd = {r["column_name"]: r["sd"] for r in sds}
    rows = []
    for j, term in enumerate(COVARIATES):
        b = float(fit.slopes[j]) if fit.kept[j] else None
        rows.append(dict(term=term, raw_slope=b,
                         standardized_slope=(b * sd[term] / sd["y"]) if b is not None and sd["y"] else None,
                         r_squared=fit.r_squared))
    return small_frame(spark, rows, "term string, raw_slope double, standardized_slope double, r_squared double")


def r2_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """R-squared, Gaussian log-likelihood and AIC as covariates enter one at a time.

    All seven models come from the leading blocks of one Gram aggregate.
    """
    frame = _persist(survey_frame(spark, data_dir).select("y", *COVARIATES))
    cols = {c: F.col(c) for c in ["y", *COVARIATES]}
    g = gram(frame, cols, None, column_means(frame, cols))
    frame.unpersist()
    rows = []
    for k in range(len(COVARIATES) + 1):
        fit = ols_from_gram(g, "y", COVARIATES[:k])
        r2 = fit.r_squared if k > 0 else 0.0
        ll = fit.log_likelihood
        rows.append(dict(step=k, term_added=COVARIATES[k - 1] if k else None, r_squared=r2,
                         log_likelihood=ll, aic=-2.0 * ll + 2.0 * (k + 2)))
    return small_frame(spark, rows, "step int, term_added string, r_squared double, log_likelihood double, aic double")


def climate_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance inflation of each covariate: diagonal of the inverse correlation matrix."""
    frame = _persist(survey_frame(spark, data_dir).select(*COVARIATES))
    cols = {c: F.col(c) for c in COVARIATES}
    g = gram(frame, cols, None, column_means(frame, cols))
    frame.unpersist()
    s = g.centered()
    rows = []
    for j, term in enumerate(COVARIATES):
        others = [i for i in range(len(COVARIATES)) if i != j]
        inv, kept = sweep_solve(s[np.ix_(others, others)])
        sxy = s[others, j]
        explained = float(sxy @ inv @ sxy)
        r2 = explained / s[j, j] if s[j, j] > 0 else 1.0
        rows.append(dict(term=term, vif=(1.0 / (1.0 - r2)) if r2 < 1.0 - 1e-12 else None))
    return small_frame(spark, rows, "term string, vif double")


def residual_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residuals of y on annual temperature, regressed on distance to edge."""
    frame = _persist(survey_frame(spark, data_dir).select("y", *COVARIATES))
    first = ols(frame, "y", ["mean_annual_temp"])
    resid = frame.select((F.col("y") - first.fitted_col()).alias("resid"), "distance_to_edge")
    second = ols(resid, "resid", ["distance_to_edge"])
    frame.unpersist()
    rows = second.coefficient_rows()
    for r in rows:
        r["r_squared"] = second.r_squared
    return small_frame(spark, rows, "term string, estimate double, std_error double, t_value double, "
                       "p_value double, r_squared double")


def climate_pearson_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of summer temperature and log abundance, with t test and Fisher interval."""
    df = with_log_abundance(distinct_surveys(spark, data_dir)).where(F.col("mean_summer_temp").isNotNull())
    cols = {"x": F.col("mean_summer_temp"), "y": F.col("y")}
    df = _persist(df.select("mean_summer_temp", "y"))
    g = gram(df, cols, None, column_means(df, cols))
    df.unpersist()
    s = g.centered()
    n = g.n
    r = s[0, 1] / math.sqrt(s[0, 0] * s[1, 1]) if s[0, 0] > 0 and s[1, 1] > 0 else None
    row = dict(n=n, r=r, df=n - 2)
    if r is not None and n > 3:
        r = max(-1.0, min(1.0, r))
        t = r * math.sqrt((n - 2) / (1.0 - r * r)) if abs(r) < 1 else math.copysign(math.inf, r)
        z = math.atanh(r) if abs(r) < 1 else math.copysign(math.inf, r)
        h = 1.959964 / math.sqrt(n - 3)
        row.update(t=t, p_value=D.t_two_sided(t, n - 2), ci_low=math.tanh(z - h), ci_high=math.tanh(z + h))
    return small_frame(spark, [row], "n bigint, r double, t double, df bigint, p_value double, "
                       "ci_low double, ci_high double")


# ----------------------------------------------------------------- bins and summaries

def abundance_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile bins of annual temperature with survey counts and mean abundance."""
    df = distinct_surveys(spark, data_dir).where(F.col("mean_annual_temp").isNotNull())
    df = _persist(df.select("mean_annual_temp", "observed_abundance"))
    breaks = quantile_breaks(df, "mean_annual_temp", [0.0, 0.25, 0.5, 0.75, 1.0])
    if not breaks:
        df.unpersist()
        return small_frame(spark, [], "bin int, lower double, upper double, surveys bigint, mean_abundance double")
    binned = df.withColumn("bin", bin_column(F.col("mean_annual_temp"), breaks))
    lower = F.element_at(F.array(*[F.lit(b) for b in breaks]), F.col("bin"))
    upper = F.element_at(F.array(*[F.lit(b) for b in breaks]), F.col("bin") + 1)
    return binned.groupBy("bin").agg(F.count(F.lit(1)).alias("surveys"),
                                     F.avg("observed_abundance").alias("mean_abundance")).select(
        "bin", lower.alias("lower"), upper.alias("upper"), "surveys", "mean_abundance")


def survey_temperature_bins(frame: DataFrame) -> DataFrame:
    breaks = quantile_breaks(frame, "mean_annual_temp", [0.0, 0.25, 0.5, 0.75, 1.0])
    return frame.withColumn("bin", bin_column(F.col("mean_annual_temp"), breaks))


def piecewise_temperature_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """An independent least-squares line of y on annual temperature within each quartile bin."""
    df = with_log_abundance(distinct_surveys(spark, data_dir)).where(F.col("mean_annual_temp").isNotNull())
    df = _persist(df.select("mean_annual_temp", "y"))
    binned = survey_temperature_bins(df)
    x, y = F.col("mean_annual_temp"), F.col("y")
    g = binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"), F.avg(x).alias("mx"), F.avg(y).alias("my"))
    ok = F.col("sxx") > 0
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    rss = F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")
    return g.select(
        "bin", "n", F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"), slope.alias("slope"),
        F.when(ok & (F.col("n") > 2), F.sqrt(F.greatest(rss, F.lit(0.0)) / (F.col("n") - 2) / F.col("sxx")))
        .alias("slope_se"),
        F.when(ok & (F.col("syy") > 0), 1.0 - rss / F.col("syy")).alias("r_squared"))


def abundance_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, nulls, mean, sd, min and max of abundance and the six covariates over distinct surveys."""
    rows = describe_columns(distinct_surveys(spark, data_dir), ["observed_abundance", *COVARIATES])
    return small_frame(spark, rows, "column_name string, n bigint, nulls bigint, mean double, sd double, "
                       "min double, max double")


def abundance_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of survey abundance per region."""
    return box_stats(surveys_with_region(spark, data_dir), "region", "observed_abundance")


def abundance_normal_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal Q-Q coordinates of log abundance per region.

    Positions come from the distributed rank, so the largest region is
    numbered by many tasks rather than sorted in one.
    """
    df = surveys_with_region(spark, data_dir).select("survey_id", "region", F.col("y").alias("sample"))
    ranked = positions(df, ["region"], [F.col("sample"), F.col("survey_id")], "i")
    sizes = df.groupBy("region").agg(F.count(F.lit(1)).alias("_n"))
    a = F.when(F.col("_n") <= 10, F.lit(3.0 / 8.0)).otherwise(F.lit(0.5))
    prob = (F.col("i") - a) / (F.col("_n") + 1.0 - 2.0 * a)
    return ranked.join(F.broadcast(sizes), "region").select(
        "survey_id", "region", "i", "sample", norm_ppf(prob).alias("theoretical"))


def _region_moments(spark, data_dir):
    df = surveys_with_region(spark, data_dir)
    return one_way_moments(df, "region", F.col("y"))


def levene_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-centred Levene (Brown-Forsythe) test of equal spread of log abundance across regions."""
    df = _persist(surveys_with_region(spark, data_dir).select("region", "y"))
    row = levene_row(df, "region", "y")
    df.unpersist()
    return small_frame(spark, [row], "groups bigint, n bigint, f_value double, df1 bigint, df2 bigint, p_value double")


def levene_row(df: DataFrame, by: str, value: str) -> dict:
    med = df.groupBy(by).agg(F.percentile(F.col(value), 0.5).alias("_med"))
    dev = df.join(F.broadcast(med), by).select(by, F.abs(F.col(value) - F.col("_med")).alias("_d"))
    res = one_way_anova(one_way_moments(dev, by, F.col("_d")))
    return dict(groups=res["groups"], n=res["n"], f_value=res["f_value"], df1=res["df1"], df2=res["df2"],
                p_value=res["p_value"])


def tukey_region_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey honest significant differences of mean log abundance between region pairs."""
    groups = _region_moments(spark, data_dir)
    res = one_way_anova(groups)
    k, df2 = res["groups"], res["df2"]
    mse = res["ssw"] / df2
    stats = sorted(((g["region"], g["s"] / g["n"], g["n"]) for g in groups), key=lambda t: (-t[1], t[0]))
    q = D.qtukey(0.95, k, df2)
    rows = []
    for i in range(len(stats)):
        for j in range(i + 1, len(stats)):
            a, b = stats[i], stats[j]
            diff = a[1] - b[1]
            se = math.sqrt(mse / 2.0 * (1.0 / a[2] + 1.0 / b[2]))
            rows.append(dict(region_a=a[0], region_b=b[0], diff=diff, ci_low=diff - q * se, ci_high=diff + q * se,
                             p_adj=1.0 - D.ptukey(abs(diff) / se, k, df2)))
    return small_frame(spark, rows, "region_a string, region_b string, diff double, ci_low double, "
                       "ci_high double, p_adj double")


# ----------------------------------------------------------------- factorial models

def _effort_cells(spark, data_dir):
    df = surveys_with_region(spark, data_dir).where(F.col("effort_minutes").isNotNull())
    return cell_stats(df, ["region", "effort_minutes"], "y")


FACTOR_TERMS = [("region",), ("effort_minutes",), ("region", "effort_minutes")]


def _term_label(t: str) -> str:
    return t.replace("effort_minutes", "effort")


def anova_sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type I ANOVA of log abundance on region, effort and their interaction."""
    model = CellModel(_effort_cells(spark, data_dir), ["region", "effort_minutes"], FACTOR_TERMS)
    rows = model.sequential()
    for r in rows:
        r["term"] = _term_label(r["term"])
    return small_frame(spark, rows, "term string, df bigint, sum_sq double, mean_sq double, f_value double, "
                       "p_value double")


def anova_type3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type III tests with sum-to-zero contrasts: each term given all others."""
    model = CellModel(_effort_cells(spark, data_dir), ["region", "effort_minutes"], FACTOR_TERMS, "sum")
    rows = model.type3()
    for r in rows:
        r["term"] = _term_label(r["term"]).replace("(Intercept)", "intercept")
    return small_frame(spark, rows, "term string, df bigint, sum_sq double, f_value double, p_value double")


def ols_cell_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model mean, pooled-variance SE and 95% interval per observed region x effort cell."""
    cells = _effort_cells(spark, data_dir)
    model = CellModel(cells, ["region", "effort_minutes"], FACTOR_TERMS)
    mse, df_res = model.residual_mse()
    t = D.t_ppf(0.975, df_res)
    rows = []
    for c in cells:
        mean = c["sy"] / c["n"]
        se = math.sqrt(mse / c["n"])
        rows.append(dict(region=c["region"], effort_minutes=c["effort_minutes"], n=c["n"], mean=mean, se=se,
                         ci_low=mean - t * se, ci_high=mean + t * se))
    return small_frame(spark, rows, "region string, effort_minutes double, n bigint, mean double, se double, "
                       "ci_low double, ci_high double")


# DuckDB SQL stating what the summaries above return; the tests compare the two.

SURVEYS_CTE = """
surveys AS (SELECT DISTINCT ON (survey_id) * FROM abundance_surveys)
"""

ABUNDANCE_DESCRIBE_SQL = "WITH " + SURVEYS_CTE + """
SELECT 'observed_abundance' AS column_name, count(observed_abundance) AS n, count(*) - count(observed_abundance) AS nulls, avg(observed_abundance) AS mean, stddev_samp(observed_abundance) AS sd, CAST(min(observed_abundance) AS DOUBLE) AS min, CAST(max(observed_abundance) AS DOUBLE) AS max FROM surveys
UNION ALL
SELECT 'mean_annual_temp' AS column_name, count(mean_annual_temp) AS n, count(*) - count(mean_annual_temp) AS nulls, avg(mean_annual_temp) AS mean, stddev_samp(mean_annual_temp) AS sd, CAST(min(mean_annual_temp) AS DOUBLE) AS min, CAST(max(mean_annual_temp) AS DOUBLE) AS max FROM surveys
UNION ALL
SELECT 'mean_summer_temp' AS column_name, count(mean_summer_temp) AS n, count(*) - count(mean_summer_temp) AS nulls, avg(mean_summer_temp) AS mean, stddev_samp(mean_summer_temp) AS sd, CAST(min(mean_summer_temp) AS DOUBLE) AS min, CAST(max(mean_summer_temp) AS DOUBLE) AS max FROM surveys
UNION ALL
SELECT 'annual_precipitation' AS column_name, count(annual_precipitation) AS n, count(*) - count(annual_precipitation) AS nulls, avg(annual_precipitation) AS mean, stddev_samp(annual_precipitation) AS sd, CAST(min(annual_precipitation) AS DOUBLE) AS min, CAST(max(annual_precipitation) AS DOUBLE) AS max FROM surveys
UNION ALL
SELECT 'summer_precipitation' AS column_name, count(summer_precipitation) AS n, count(*) - count(summer_precipitation) AS nulls, avg(summer_precipitation) AS mean, stddev_samp(summer_precipitation) AS sd, CAST(min(summer_precipitation) AS DOUBLE) AS min, CAST(max(summer_precipitation) AS DOUBLE) AS max FROM surveys
UNION ALL
SELECT 'distance_to_edge' AS column_name, count(distance_to_edge) AS n, count(*) - count(distance_to_edge) AS nulls, avg(distance_to_edge) AS mean, stddev_samp(distance_to_edge) AS sd, CAST(min(distance_to_edge) AS DOUBLE) AS min, CAST(max(distance_to_edge) AS DOUBLE) AS max FROM surveys
UNION ALL
SELECT 'total_edge' AS column_name, count(total_edge) AS n, count(*) - count(total_edge) AS nulls, avg(total_edge) AS mean, stddev_samp(total_edge) AS sd, CAST(min(total_edge) AS DOUBLE) AS min, CAST(max(total_edge) AS DOUBLE) AS max FROM surveys
"""

ABUNDANCE_QUANTILE_BINS_SQL = "WITH " + SURVEYS_CTE + """
, s AS (SELECT * FROM surveys WHERE mean_annual_temp IS NOT NULL)
, b AS (SELECT quantile_cont(mean_annual_temp, [0.0, 0.25, 0.5, 0.75, 1.0]) AS q FROM s)
, binned AS (
  SELECT s.*, b.q, CAST(1 + (mean_annual_temp > q[2])::INT + (mean_annual_temp > q[3])::INT
                       + (mean_annual_temp > q[4])::INT AS INTEGER) AS bin
  FROM s, b)
SELECT bin, any_value(q[bin]) AS lower, any_value(q[bin + 1]) AS upper, count(*) AS surveys,
       avg(observed_abundance) AS mean_abundance
FROM binned GROUP BY bin
"""

ABUNDANCE_BOX_STATS_SQL = "WITH " + SURVEYS_CTE + """
, s AS (SELECT f.region, CAST(observed_abundance AS DOUBLE) AS v FROM surveys JOIN field_sites f USING (site_id))
, q AS (SELECT region, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
               quantile_cont(v, 0.75) AS q3 FROM s GROUP BY region)
SELECT q.region, q.n, q.q1, q.median, q.q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN s USING (region) GROUP BY q.region, q.n, q.q1, q.median, q.q3
"""

SURVEY_FRAME_CTE = SURVEYS_CTE + """
, frame AS (SELECT *, ln(1 + observed_abundance) AS y FROM surveys
            WHERE mean_annual_temp IS NOT NULL AND mean_summer_temp IS NOT NULL
              AND annual_precipitation IS NOT NULL AND summer_precipitation IS NOT NULL
              AND distance_to_edge IS NOT NULL AND total_edge IS NOT NULL)
"""

PIECEWISE_TEMPERATURE_LINES_SQL = "WITH " + SURVEYS_CTE + """
, s AS (SELECT *, ln(1 + observed_abundance) AS y FROM surveys WHERE mean_annual_temp IS NOT NULL)
, b AS (SELECT quantile_cont(mean_annual_temp, [0.0, 0.25, 0.5, 0.75, 1.0]) AS q FROM s)
, binned AS (SELECT s.*, CAST(1 + (mean_annual_temp > q[2])::INT + (mean_annual_temp > q[3])::INT
                              + (mean_annual_temp > q[4])::INT AS INTEGER) AS bin FROM s, b)
, g AS (SELECT bin, count(*) AS n, regr_sxx(y, mean_annual_temp) AS sxx, regr_syy(y, mean_annual_temp) AS syy,
               regr_sxy(y, mean_annual_temp) AS sxy, avg(mean_annual_temp) AS mx, avg(y) AS my
        FROM binned GROUP BY bin)
SELECT bin, n,
  CASE WHEN sxx > 0 THEN my - sxy / sxx * mx END AS intercept,
  CASE WHEN sxx > 0 THEN sxy / sxx END AS slope,
  CASE WHEN sxx > 0 AND n > 2 THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2) / sxx) END AS slope_se,
  CASE WHEN sxx > 0 AND syy > 0 THEN 1 - (syy - sxy * sxy / sxx) / syy END AS r_squared
FROM g
"""


LOESS_POINTS = 50


def loess_trend(spark: SparkSession, data_dir: str, points: int = LOESS_POINTS) -> DataFrame:
    """Local quadratic trend (span 0.75, tricube weights) of log abundance on summer temperature."""
    from quadrat.operators.smoothers import loess_grid

    rows = loess_grid(survey_frame(spark, data_dir), "mean_summer_temp", "y", points)
    return small_frame(spark, rows, "point int, x double, fit double")


SURVEY_KEY = ["survey_id"]


def survey_upsert(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the survey uploads into the keyed survey table; a rerun leaves the table unchanged.

    Without a ``target`` the merge starts a new table under the session's shared folder.
    """
    from quadrat.operators.upsert import merge_keyed
    from quadrat.session import run_path

    target = target or run_path(spark, "surveys")
    uploads = load_table(spark, data_dir, "abundance_surveys")
    return merge_keyed(spark, target, uploads, SURVEY_KEY)
