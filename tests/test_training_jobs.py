"""Whole training jobs on the small tables: curves, sweeps, comparisons, refresh and the command line."""

from __future__ import annotations

import math

import numpy as np
import pytest

from rankfold import cli
from rankfold.functions.hashing import uniform
from rankfold.operators.split import split_frames
from rankfold.plans import approx, refresh, training
from rankfold.sources.tables import read_factors, read_ratings, read_table
from sequential_sgd import sequential_sgd


@pytest.fixture(scope="module")
def split_rows(spark, sf_small):
    """Train and test rows as tuples."""
    return [
        [tuple(r) for r in part.select("user_id", "item_id", "rating").collect()]
        for part in split_frames(read_ratings(spark, sf_small))
    ]


def test_als_loss_never_rises(spark, sf_small, split_rows):
    train, test = split_rows
    rows = training.als_loss_history(spark, sf_small).orderBy("iteration").collect()
    assert [r["iteration"] for r in rows] == list(range(1, 11))
    losses = [r["train_loss"] for r in rows]
    assert all(b <= a * (1 + 1e-9) for a, b in zip(losses, losses[1:]))
    users, items = {u for u, _, _ in train}, {i for _, i, _ in train}
    assert {r["n_scored"] for r in rows} == {sum(u in users and i in items for u, i, _ in test)}
    assert all(r["train_loss"] >= r["train_mse"] * len(train) for r in rows)
    assert rows[-1]["train_mse"] < np.var([r for _, _, r in train])


def test_models_are_compared_on_the_same_rows(spark, sf_small, split_rows):
    als, sgd = sorted(training.compare_models(spark, sf_small).collect(), key=lambda r: r["model"])
    assert (als["model"], sgd["model"]) == ("als", "sgd") and als["n_scored"] == sgd["n_scored"]
    _, _, hist = sequential_sgd(split_rows[0], 10, 10, 0.001, 0.05)
    assert sgd["train_mse"] == pytest.approx(hist[-1], rel=1e-9)


def test_penalty_sweep_chooses_the_smallest_error(spark, sf_small):
    rows = training.als_reg_sweep(spark, sf_small, grid=(0.2, 0.02)).collect()
    assert [r["reg"] for r in rows] == [0.02, 0.2]
    assert [r["test_mse"] for r in rows if r["chosen"]] == [min(r["test_mse"] for r in rows)]


def test_cross_validation_tests_every_row_once(spark, sf_small):
    ratings = read_ratings(spark, sf_small)
    rows = {r["fold"]: r for r in training.als_cross_validate(spark, sf_small, folds=2).collect()}
    first = ratings.where(uniform("fold", ratings.user_id, ratings.item_id, 42) < 0.5).count()
    assert (rows[0]["n_test"], rows[-1]["n_test"]) == (first, ratings.count())
    assert rows[-1]["mse"] == pytest.approx((rows[0]["mse"] + rows[1]["mse"]) / 2)


def test_temporal_evaluation_counts(spark, sf_small):
    rows = read_ratings(spark, sf_small).collect()
    late = [r for r in rows if r["ts"] is not None and r["ts"] >= 1704067200]
    got = training.temporal_evaluation(spark, sf_small).first()
    assert (got["n_train"], got["n_test"]) == (len(rows) - len(late), len(late))
    assert 0 < got["n_scored"] <= len(late) and math.isfinite(got["test_mse"])


def test_refresh_publishes_the_better_model(spark, sf_small, scratch_dir):
    got = refresh.refresh_model(spark, sf_small, scratch_dir).first()
    assert got["n_train"] + got["n_test"] == got["n_ratings"] == spark.read.parquet(f"{scratch_dir}/ratings").count()
    assert got["published"] == ("retrained" if got["retrained_mse"] < got["saved_mse"] else "saved")
    serving = spark.read.parquet(f"{scratch_dir}/serving")
    users = spark.read.parquet(f"{scratch_dir}/retrained/user_factors") if got["published"] == "retrained" else read_factors(
        spark, sf_small, "user"
    )
    assert serving.where("side = 'user'").count() == users.count()


def test_user_estimates_keep_their_error_bound(spark, sf_mid):
    ratings = read_ratings(spark, sf_mid)
    exact = ratings.select("user_id").distinct().count()
    assert approx.distinct_users_estimate(spark, sf_mid).first()[0] == pytest.approx(exact, rel=0.05)


def test_monthly_user_estimates_keep_their_error_bound(spark, sf_mid):
    rows = read_table(spark, sf_mid, "ratings").where("ts is not null").select("user_id", "ts").toPandas()
    months = np.array(rows["ts"].to_numpy(dtype="int64"), dtype="datetime64[s]").astype("datetime64[M]").astype(str)
    exact = rows.groupby(months)["user_id"].nunique()
    got = {r["month"]: r["n_users_est"] for r in approx.monthly_users_estimate(spark, sf_mid).collect()}
    assert set(got) == set(exact.index) and all(got[m] == pytest.approx(n, rel=0.05) for m, n in exact.items())


def test_activity_quantiles_keep_their_rank_bound(spark, sf_mid):
    activity = np.sort(read_table(spark, sf_mid, "ratings").groupBy("user_id").count().toPandas()["count"].to_numpy())
    n = len(activity)
    rows = approx.activity_quantiles(spark, sf_mid).collect()
    assert [r["q"] for r in rows] == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        first, last = np.searchsorted(activity, r["activity"], "left") + 1, np.searchsorted(activity, r["activity"], "right")
        assert first <= last and first <= (r["q"] + 0.01) * n and last >= (r["q"] - 0.01) * n


def test_command_line_studies_a_text_file(spark, sf_small, scratch_dir, capsys):
    lines = read_table(spark, sf_small, "rating_lines")
    lines.write.text(f"{scratch_dir}/ratings.dat")
    settings = ["--rank", "3", "--epochs", "2", "--step", "0.002", "--reg", "0.1"]
    cli.main(["study", f"{scratch_dir}/ratings.dat", "--out", f"{scratch_dir}/out", *settings])
    assert "test_mse" in capsys.readouterr().out
    counts = spark.read.parquet(f"{scratch_dir}/out/lines/counts").first()
    ratings = spark.read.parquet(f"{scratch_dir}/out/lines/ratings")
    assert counts["lines_read"] == lines.count() and counts["lines_kept"] == ratings.count()
    assert ratings.columns == ["user_id", "item_id", "rating", "ts"]
    train, _ = split_frames(ratings)
    _, _, hist = sequential_sgd([tuple(r)[:3] for r in train.collect()], 3, 2, 0.002, 0.1)
    got = [r["mse"] for r in spark.read.parquet(f"{scratch_dir}/out/sgd/history").orderBy("epoch").collect()]
    np.testing.assert_allclose(got, hist, rtol=1e-9)


def test_command_line_fits_als_on_lines(spark, sf_small, scratch_dir, capsys):
    cli.main(["als", f"{sf_small}/rating_lines.parquet", "--out", scratch_dir, "--rank", "4", "--iterations", "2"])
    assert "n_scored" in capsys.readouterr().out
    assert len(spark.read.parquet(f"{scratch_dir}/model/user_factors").first()["features"]) == 4
