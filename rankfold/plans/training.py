"""Training and evaluation jobs: ALS, the hashed random baseline, simple baselines.

Each job takes the session and the folder holding the tables and returns a
DataFrame. Trained factor tables are written to a fresh folder under the
session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.operators import evaluate
from rankfold.operators.als import fit_als, lay_out, train_als
from rankfold.operators.als_history import als_history
from rankfold.operators.model import FactorModel, init_factors
from rankfold.operators.scoring import predict
from rankfold.operators.split import mark_held_out, split_frames
from rankfold.session import new_work_dir, tune
from rankfold.sources.lines import ingest_ratings, read_ingested_ratings
from rankfold.sources.tables import read_ratings, table_path

#: Default ALS settings: rank 10, 10 iterations, penalty 0.02 per rating row.
ALS_RANK, ALS_ITERATIONS, ALS_REG = 10, 10, 0.02


def _saved(model: FactorModel, label: str) -> FactorModel:
    spark = model.user_factors.sparkSession
    path = new_work_dir(spark, label)
    model.write(path)
    return FactorModel.read(spark, path, model.rank, model.seed)


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ALS on all rating rows and write the two factor tables; ``side, id, features``."""
    tune(spark)
    model = _saved(fit_als(read_ratings(spark, data_dir), ALS_RANK, ALS_ITERATIONS, ALS_REG), "als-model")
    return model.long_form()


def als_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every rating row's pair with a fresh ALS model; unknown ids are dropped."""
    tune(spark)
    ratings = read_ratings(spark, data_dir)
    model = fit_als(ratings, ALS_RANK, ALS_ITERATIONS, ALS_REG)
    return predict(ratings.select("user_id", "item_id"), model, "drop")


def als_training_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample MSE of ALS on all rating rows: ``n_scored, mse``."""
    tune(spark)
    ratings = read_ratings(spark, data_dir)
    model = fit_als(ratings, ALS_RANK, ALS_ITERATIONS, ALS_REG)
    return evaluate.mse(ratings, model, "drop")


def random_factor_baseline(spark: SparkSession, data_dir: str, rank: int = 20) -> DataFrame:
    """Test MSE of untrained hashed rank-20 vectors: ``n_test, mse``."""
    tune(spark)
    _, test = split_frames(read_ratings(spark, data_dir))
    return evaluate.hashed_start_mse(test, rank).select(F.col("n_scored").alias("n_test"), "mse")


def initial_factors(spark: SparkSession, data_dir: str, rank: int = 10) -> DataFrame:
    """Hashed start vectors for every user and item of the ratings: ``side, id, features``."""
    return init_factors(read_ratings(spark, data_dir), rank).long_form()


def mean_rating_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return evaluate.global_mean_baseline(read_ratings(spark, data_dir))


def damped_bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    tune(spark)
    return evaluate.bias_baseline(read_ratings(spark, data_dir))


def _test_error(test: DataFrame, model: FactorModel) -> tuple[int, float | None]:
    """Held-out ``(n_scored, mse)`` with rows of untrained ids dropped."""
    row = evaluate.mse(test, model, "drop").first()
    return row["n_scored"], row["mse"]


def evaluate_als_on_lines(
    spark: SparkSession,
    lines_path: str,
    out_dir: str | None = None,
    rank: int = ALS_RANK,
    iterations: int = ALS_ITERATIONS,
    reg: float = ALS_REG,
) -> DataFrame:
    """The ALS job end to end: read raw lines, quarantine malformed ones, fit, report training error.

    Writes the typed ratings, the quarantined lines and the factor tables under
    ``out_dir`` (a fresh shared folder when None); returns one row:
    ``n_lines, n_ratings, n_scored, mse``.
    """
    tune(spark)
    out = out_dir or new_work_dir(spark, "als-job")
    counts = ingest_ratings(spark, lines_path, f"{out}/lines", "quarantine")
    ratings = read_ingested_ratings(spark, f"{out}/lines")
    fit_als(ratings, rank, iterations, reg).write(f"{out}/model")
    err = evaluate.mse(ratings, FactorModel.read(spark, f"{out}/model", rank), "drop").first()
    return spark.createDataFrame(
        [(counts["lines_read"], counts["lines_kept"], err["n_scored"], err["mse"])],
        "n_lines bigint, n_ratings bigint, n_scored bigint, mse double",
    )


def als_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`evaluate_als_on_lines` on the ``rating_lines`` table."""
    return evaluate_als_on_lines(spark, table_path(data_dir, "rating_lines"))


def als_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and held-out error of ALS after each iteration, on the hashed split."""
    tune(spark)
    train, test = split_frames(read_ratings(spark, data_dir))
    return als_history(train, test, ALS_RANK, ALS_ITERATIONS, ALS_REG)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALS against SGD on one hashed split: ``model, n_scored, train_mse, test_mse``.

    Test rows whose user or item is not in the train split are dropped for
    both models, so both are scored on the same rows.
    """
    from rankfold.operators.sgd import fit_sgd
    from rankfold.plans.gradient import SGD_EPOCHS, SGD_RANK, SGD_REG, SGD_STEP

    tune(spark)
    train, test = split_frames(read_ratings(spark, data_dir))
    rows = []
    als = fit_als(train, ALS_RANK, ALS_ITERATIONS, ALS_REG)
    sgd = fit_sgd(train, rank=SGD_RANK, epochs=SGD_EPOCHS, step=SGD_STEP, reg=SGD_REG).model
    for name, model in (("als", als), ("sgd", sgd)):
        train_mse = evaluate.mse(train, model, "drop").first()["mse"]
        n_scored, test_mse = _test_error(test, model)
        rows.append((name, n_scored, train_mse, test_mse))
    return spark.createDataFrame(rows, "model string, n_scored bigint, train_mse double, test_mse double")


#: Penalties tried by :func:`als_reg_sweep`.
REG_GRID = (0.005, 0.02, 0.05, 0.1, 0.2)


def als_reg_sweep(spark: SparkSession, data_dir: str, grid: tuple[float, ...] = REG_GRID) -> DataFrame:
    """Held-out error of ALS for each penalty; ``chosen`` marks the smallest (ties to the smaller penalty)."""
    tune(spark)
    data = lay_out(mark_held_out(read_ratings(spark, data_dir)).withColumn("fold", F.col("held_out").cast("int")))
    results = []
    for reg in sorted(grid):
        n_scored, err = train_als(data, spark, ALS_RANK, ALS_ITERATIONS, reg, held_out=1).test_error()
        results.append((float(reg), n_scored, err))
    best = min(results, key=lambda r: (float("inf") if r[2] is None else r[2], r[0]))
    return spark.createDataFrame(
        [(reg, n, err, (reg, n, err) == best) for reg, n, err in results],
        "reg double, n_scored bigint, test_mse double, chosen boolean",
    )


def als_cross_validate(spark: SparkSession, data_dir: str, folds: int = 3, seed: int = 42) -> DataFrame:
    """K-fold error of ALS with folds by pair (``floor(K uniform('fold', user, item))``).

    One row per fold (``n_test``, ``n_scored``, ``mse``) and a total row, fold
    -1, with the summed counts and the mean of the fold errors.
    """
    from rankfold.functions.hashing import uniform

    tune(spark)
    ratings = read_ratings(spark, data_dir).select(
        "user_id", "item_id", "rating",
        F.floor(F.lit(folds) * uniform("fold", F.col("user_id"), F.col("item_id"), seed)).cast("int").alias("fold"),
    )
    sizes = dict(ratings.groupBy("fold").count().collect())
    data = lay_out(ratings)
    rows = []
    for f in range(folds):
        n_scored, err = train_als(data, spark, ALS_RANK, ALS_ITERATIONS, ALS_REG, held_out=f).test_error()
        rows.append((f, sizes.get(f, 0), n_scored, err))
    errs = [r[3] for r in rows if r[3] is not None]
    rows.append((-1, sum(r[1] for r in rows), sum(r[2] for r in rows), sum(errs) / len(errs) if errs else None))
    return spark.createDataFrame(rows, "fold int, n_test bigint, n_scored bigint, mse double")


def temporal_evaluation(spark: SparkSession, data_dir: str, cutoff: int = 1704067200) -> DataFrame:
    """ALS trained before a cutoff time and scored after it, against the train-mean predictor.

    One row: ``n_train, n_test, n_scored, test_mse, mean_mse``; rows of ids
    unseen before the cutoff are dropped from both errors.
    """
    from rankfold.operators.split import temporal_split

    tune(spark)
    tagged = temporal_split(read_ratings(spark, data_dir)).persist()
    train = tagged.where(F.col("split") == "train")
    test = tagged.where(F.col("split") == "test")
    counts = tagged.agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("split") == "test", 1)).alias("n_test"),
        F.avg(F.when(F.col("split") == "train", F.col("rating"))).alias("mean"),
    ).first()
    model = fit_als(train, ALS_RANK, ALS_ITERATIONS, ALS_REG)
    scored = predict(test.select("user_id", "item_id", "rating"), model, "drop")
    err = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("rating") - F.col("prediction")) ** 2).alias("mse"),
        F.avg((F.col("rating") - F.lit(counts["mean"])) ** 2).alias("mean_mse"),
    ).first()
    tagged.unpersist()
    return spark.createDataFrame(
        [(counts["n_train"], counts["n_test"], err["n"], err["mse"], err["mean_mse"])],
        "n_train bigint, n_test bigint, n_scored bigint, test_mse double, mean_mse double",
    )



# Reference SQL (DuckDB) over tables registered as views under their names.

HASHED_INITIAL_FACTORS_SQL = """
SELECT 'user' AS side, user_id AS id,
       [('0x' || substr(md5(concat_ws(':', 42, 'user', user_id, k)), 1, 8))::BIGINT / 4294967296.0 FOR k IN range(10)] AS features
FROM (SELECT DISTINCT user_id FROM ratings)
UNION ALL
SELECT 'item' AS side, item_id AS id,
       [('0x' || substr(md5(concat_ws(':', 42, 'item', item_id, k)), 1, 8))::BIGINT / 4294967296.0 FOR k IN range(10)] AS features
FROM (SELECT DISTINCT item_id FROM ratings)
"""

RANDOM_FACTOR_BASELINE_SQL = """
WITH test AS (
  SELECT user_id, item_id, rating FROM ratings
  WHERE ('0x' || substr(md5(concat_ws(':', 42, 'split', user_id, item_id)), 1, 8))::BIGINT / 4294967296.0 >= 0.7
)
SELECT count(*) AS n_test,
       avg(power(rating - list_dot_product(
         [('0x' || substr(md5(concat_ws(':', 42, 'user', user_id, k)), 1, 8))::BIGINT / 4294967296.0 FOR k IN range(20)],
         [('0x' || substr(md5(concat_ws(':', 42, 'item', item_id, k)), 1, 8))::BIGINT / 4294967296.0 FOR k IN range(20)]), 2)) AS mse
FROM test
"""

MEAN_RATING_BASELINE_SQL = """
WITH s AS (
  SELECT rating, ('0x' || substr(md5(concat_ws(':', 42, 'split', user_id, item_id)), 1, 8))::BIGINT / 4294967296.0 < 0.7 AS tr
  FROM ratings
), m AS (
  SELECT count(*) FILTER (WHERE tr) AS n_train, count(*) FILTER (WHERE NOT tr) AS n_test,
         avg(rating) FILTER (WHERE tr) AS train_mean
  FROM s
)
SELECT n_train, n_test, train_mean,
       (SELECT avg(power(s.rating - m.train_mean, 2)) FROM s WHERE NOT s.tr) AS mse
FROM m
"""

DAMPED_BIASES_SQL = """
WITH train AS (
  SELECT user_id, item_id, rating FROM ratings
  WHERE ('0x' || substr(md5(concat_ws(':', 42, 'split', user_id, item_id)), 1, 8))::BIGINT / 4294967296.0 < 0.7
), mu AS (SELECT avg(rating) AS mu FROM train),
bi AS (SELECT item_id, sum(rating - mu) / (25 + count(*)) AS b_i FROM train, mu GROUP BY item_id),
bu AS (SELECT user_id, sum(rating - mu - b_i) / (10 + count(*)) AS b_u FROM train JOIN bi USING (item_id), mu GROUP BY user_id)
SELECT 'global' AS side, 0::BIGINT AS id, mu AS bias FROM mu
UNION ALL SELECT 'item', item_id, b_i FROM bi
UNION ALL SELECT 'user', user_id, b_u FROM bu
"""

