"""Tests for running Spark jobs concurrently."""

import posixpath

import pytest

from fundlake.operators.columns import MissingColumnsError
from fundlake.plans.lake import Lake
from fundlake.plans.processing import process_raw
from fundlake.session import meanwhile, scratch_folder


def test_background_job_inherits_local_properties_and_scratch_dir(spark):
    def get_job_context():
        owner = spark.sparkContext.getLocalProperty("owner")
        return owner, posixpath.dirname(scratch_folder(spark, "rows"))

    spark.sparkContext.setLocalProperty("owner", "caller")
    with meanwhile(spark, get_job_context) as await_result:
        assert await_result() == get_job_context()


def test_background_job_error_propagates_when_not_awaited(spark):
    with pytest.raises(ZeroDivisionError), meanwhile(spark, lambda: 1 / 0):
        pass


def test_malformed_registry_leaves_daily_table_unchanged(spark, tmp_path):
    # Synthetic input files. The registry is missing its key column.
    (raw_dir := tmp_path / "raw").mkdir()
    (raw_dir / "cad_fi.csv").write_text("DENOM_SOCIAL\nA fund\n")
    (raw_dir / "inf_diario_fi_1.csv").write_text("CNPJ_FUNDO;DT_COMPTC\n1;2024-01-02\n")
    daily_path = Lake.at(processed_dir := str(tmp_path / "processed")).daily
    spark.range(5).write.parquet(daily_path)
    with pytest.raises(MissingColumnsError):
        process_raw(spark, str(raw_dir), processed_dir)
    assert spark.read.parquet(daily_path).count() == 5
