import tempfile

from pyspark.sql import functions as F

from quadrat.operators.upsert import merge_keyed
from quadrat.plans import surveys as S
from quadrat.sources.tables import load_table


def test_merge_is_idempotent_and_order_free(spark, odd_dir):
    uploads = load_table(spark, odd_dir, "abundance_surveys")
    once = S.survey_upsert(spark, odd_dir, tempfile.mkdtemp(prefix="upsert-a-"))
    target = tempfile.mkdtemp(prefix="upsert-b-")
    months = F.date_format("uploaded_at", "yyyyMM")
    keys = sorted(r[0] for r in uploads.select(months).distinct().collect())
    for k in reversed(keys):
        merge_keyed(spark, target, uploads.where(months == k), S.SURVEY_KEY)
    twice = merge_keyed(spark, target, uploads, S.SURVEY_KEY)
    assert once.count() == uploads.select("survey_id").distinct().count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.columns == uploads.columns
    nulls = uploads.dropDuplicates(["survey_id"]).where(F.col("mean_annual_temp").isNull()).count()
    assert once.where(F.col("mean_annual_temp").isNull()).count() == nulls
