"""No data never looks like a perfect fit: counts are 0, everything else null, trainers refuse."""

from __future__ import annotations

import pytest

from rankfold.operators import profile
from rankfold.operators.split import split_sizes

RATINGS = "user_id bigint, item_id bigint, rating double, ts bigint"
FACTORS = "id bigint, features array<double>"


@pytest.fixture()
def empty(spark):
    return spark.createDataFrame([], RATINGS)


def test_profiles_of_no_rows(empty):
    row = profile.profile(empty).first()
    assert row["n_ratings"] == 0 and row["n_users"] == 0 and row["n_items"] == 0
    assert row["max_user_id"] is None and row["density_pct"] is None
    assert profile.matrix_density(empty).first()["density_pct"] is None
    assert {r["split"]: r["n_rows"] for r in split_sizes(empty).collect()} == {"train": 0, "test": 0}
