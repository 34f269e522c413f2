"""Match assembly and the dataset against plain SQL over the same tables."""

import pytest

from draftwise.plans import datasets as D
from tests.conftest import assert_same_as_sql, tables_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pro_matches(spark, scale):
    assert_same_as_sql(D.pro_matches(spark, tables_dir(scale)), D.PRO_MATCHES_SQL, scale)


@pytest.mark.parametrize("region", ["europe", "kr"])
def test_ladder_matches(spark, region):
    got = D.ladder_matches(spark, tables_dir("odd"), region)
    assert_same_as_sql(got, D.ladder_matches_sql(region), "odd")


def test_unknown_region_fails_before_reading(spark):
    with pytest.raises(ValueError):
        D.ladder_matches(spark, "/nonexistent", "EU")


def test_build_dataset(spark):
    assert_same_as_sql(D.build_dataset(spark, tables_dir("sf0.01")), D.DATASET_SQL, "sf0.01")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_union_regions(spark, scale):
    assert_same_as_sql(D.union_regions(spark, tables_dir(scale)), D.UNION_REGIONS_SQL, scale)
