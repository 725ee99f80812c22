"""Training jobs: walk-forward folds, holdout split, sequences, classifiers,
out-of-fold predictions, meta-labelling and ensemble voting."""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.operators import boosting, clean
from barwise.operators import labels as lb
from barwise.operators import models as md
from barwise.operators import portfolio as pf
from barwise.operators.bundles import Bundle, load_bundle, save_bundle
from barwise.operators.recursive import series_kernel
from barwise.plans import dataset, labels, panel
from barwise.plans.dataset import HEADLINE_FEATURES
from barwise.plans.labels import LABEL_TOUCHES_CTE, TRIPLE_BARRIER_LABELS_SQL
from barwise.sources.versions import new_version, newest_version
from barwise.session import checkpoint_root, fresh_state_dir, materialize

KEYS = md.KEYS
# Rounds and levels of the boosted classifier.
TREES, DEPTH = 100, 10


# Training tables already written in this session, by input folder.
_TRAINING: dict[tuple[str, str], str] = {}


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """The feature table, written once per session to the checkpoint folder and
    read back by every fold and every training job."""
    key = (spark.sparkContext.applicationId, root)
    if key not in _TRAINING:
        path = f"{fresh_state_dir(spark, 'feature_table')}/table"
        dataset.feature_table(spark, root).write.parquet(path)
        _TRAINING[key] = path
    return spark.read.parquet(_TRAINING[key])


def walk_forward_folds(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    return md.walk_forward_folds(labels.triple_barrier_labels(spark, root), folds)


def holdout_split(spark: SparkSession, root: str, months: int = 2) -> DataFrame:
    return md.holdout_split(labels.triple_barrier_labels(spark, root), months)


def label_overlap_check(spark: SparkSession, root: str) -> DataFrame:
    """How many training rows of each fold learn from prices of its test period through their 10-bar label."""
    marked = series_kernel(panel.normalized(spark, root), ["atr_14", "cusum_event"], keep=["close"])
    decided = materialize(lb.decision_dates(marked, LABEL_BARS))
    return md.label_overlap(md.walk_forward_folds(decided), decided)


def sequence_windows(spark: SparkSession, root: str, lookback: int = 32) -> DataFrame:
    """Sliding ``lookback``-row sequences of the headline features, labelled by the last row."""
    return md.sequence_windows(dataset.feature_panel(spark, root), HEADLINE_FEATURES, lookback)


# ---------------------------------------------------------------- classifiers

# Boosted fold results already written in this session, by input folder.
_BOOSTED: dict[tuple[str, str], str] = {}


def model_store(spark: SparkSession, root: str, name: str) -> str:
    """Where the versions of a model fitted on the tables of ``root`` are kept."""
    return f"{checkpoint_root(spark)}/barwise/models/{hashlib.sha256(root.encode()).hexdigest()[:16]}/{name}"


def boosted_folds(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Fold report and scored test rows of the walk-forward boosted classifier.

    The five folds and the model on all rows are fitted together.  The fold report, the
    out-of-fold predictions, meta-labelling and the ensemble share them, so the results
    are written once under the checkpoint folder; the model on all rows is saved with
    its features and metadata.
    """
    key = (spark.sparkContext.applicationId, root)
    if key not in _BOOSTED:
        data = training_rows(spark, root)
        features = md.feature_columns(data)
        folds = materialize(md.walk_forward_folds(data))
        ends = [row.n for row in folds.where("role = 'train'").groupBy("fold").agg(F.count("*").alias("n")).orderBy("fold").collect()]
        rows = materialize(md.number_rows(data).withColumn("label", md.class_index(F.col(md.TARGET))))
        *models, final = boosting.fit_periods(rows, features, [*ends, data.count()], TREES, DEPTH)
        tests = reduce(DataFrame.unionByName, [test.withColumn("fold", F.lit(i)) for i, (_, test) in md.fold_sides(data, folds).items()])
        scored = boosting.score(tests, dict(enumerate(models)), ["fold", *KEYS, md.TARGET], "fold")
        path = f"{fresh_state_dir(spark, 'boosted_folds')}"
        scored.withColumn("pred", md.argmax_class(*map(F.col, ("p_sell", "p_hold", "p_buy")))).write.parquet(f"{path}/scored")
        md.fold_report(spark.read.parquet(f"{path}/scored"), folds).write.parquet(f"{path}/report")
        ranked = sorted(zip(features, final.importances().tolist()), key=lambda pair: (-pair[1], pair[0]))
        save_bundle(spark, Bundle(final, features, {
            "kind": "boosted", "target": md.TARGET, "trees": TREES, "max_depth": DEPTH, "rows": data.count(),
            "top_15": ranked[:15], "top_20": ranked[:20], "bottom_20": ranked[-20:]}), model_store(spark, root, "boosted"))
        _BOOSTED[key] = path
    path = _BOOSTED[key]
    return spark.read.parquet(f"{path}/report"), spark.read.parquet(f"{path}/scored")


def train_boosted_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fold report of the walk-forward boosted-tree classifier of the 10-bar label."""
    return boosted_folds(spark, root)[0]


def fold_classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1, support and AUC of each class in every fold of the boosted classifier."""
    return md.fold_classification_report(boosted_folds(spark, root)[1])


def latest_model_signals(spark: SparkSession, root: str) -> DataFrame:
    """Buy, hold or sell signal of every ticker's newest bar by the saved boosted model.

    A ticker without a row on the latest date gets signal 0.  The model is fitted first
    where none was saved.
    """
    store = model_store(spark, root, "boosted")
    bundle = load_bundle(spark, store)
    if bundle is None:
        boosted_folds(spark, root)
        bundle = load_bundle(spark, store)
    data = training_rows(spark, root)
    last = data.agg(F.max("date")).first()[0]
    scored = boosting.score(data.where(F.col("date") == F.lit(last)), {0: bundle.model}, ["ticker"])
    shares = [F.col(c) for c in ("p_sell", "p_hold", "p_buy")]
    return (data.select("ticker").distinct().join(scored, "ticker", "left").select(
        "ticker", F.lit(last).cast("date").alias("date"), *[c.alias(f"pred_proba_{name}") for c, name in zip(shares, ("sell", "hold", "buy"))],
        F.when(shares[0].isNull(), 0).otherwise(md.argmax_class(*shares)).alias("signal")))


def save_final_model(spark: SparkSession, root: str, name: str, train: DataFrame, features: list[str], estimator) -> None:
    """Fit ``estimator`` on all rows of ``train`` and save it with its features and metadata."""
    model = Pipeline(stages=[md.assembler(features), estimator]).fit(train)
    fitted = model.stages[-1]
    ranked = sorted(zip(features, fitted.featureImportances.toArray().tolist()), key=lambda pair: (-pair[1], pair[0])) \
        if hasattr(fitted, "featureImportances") else []
    save_bundle(spark, Bundle(model, features, {"kind": name, "target": md.TARGET, "top_15": ranked[:15]}), model_store(spark, root, name))


# Estimator of each saved tree model, and whether its classes are balanced.
TREE_MODELS = {"forest": (md.forest_estimator, True), "tree": (md.tree_estimator, False)}


def save_final_tree_model(spark: SparkSession, root: str, name: str) -> None:
    """Fit a forest or a single tree on all rows and save it."""
    make, balanced = TREE_MODELS[name]
    data = training_rows(spark, root)
    whole = data.withColumn("label", md.class_index(F.col(md.TARGET)))
    save_final_model(spark, root, name, md.with_balanced_weights(whole) if balanced else whole, md.feature_columns(data), make())


def feature_importance(spark: SparkSession, root: str, edge: int = 20) -> DataFrame:
    """Features of the saved boosted, forest and tree models by their share of the impurity decrease.

    ``band`` marks the ``edge`` best and the ``edge`` last features of a model.  A model that
    was never saved is fitted first.
    """
    found = []
    for name in ("boosted", *TREE_MODELS):
        store = model_store(spark, root, name)
        if load_bundle(spark, store) is None:
            boosted_folds(spark, root) if name == "boosted" else save_final_tree_model(spark, root, name)
        bundle = load_bundle(spark, store)
        shares = bundle.model.importances() if name == "boosted" else bundle.model.stages[-1].featureImportances.toArray()
        ranked = sorted(zip(bundle.features, shares.tolist()), key=lambda pair: (-pair[1], pair[0]))
        found += [(name, feature, share, rank, "top" if rank <= edge else "bottom" if rank > len(ranked) - edge else None)
                  for rank, (feature, share) in enumerate(ranked, 1)]
    return spark.createDataFrame(found, "model string, feature string, importance double, rank int, band string")


def train_forest_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fold reports of a balanced random forest and a single Gini tree; both are refitted on all rows and saved."""
    data = training_rows(spark, root)
    feats = md.feature_columns(data)
    folds = md.walk_forward_folds(data)
    reports = []
    for name, (make, balanced) in TREE_MODELS.items():
        rep = md.fold_report(md.scored_folds(md.fit_fold_models(data, folds, feats, make, balanced=balanced)), folds)
        save_final_tree_model(spark, root, name)
        reports.append(rep.select(F.lit(name).alias("model"), "fold", "test_start", "test_end", "accuracy",
                                  "buy_precision"))
    return reports[0].unionByName(reports[1])


def train_mlp_classifier(spark: SparkSession, root: str, rows: int = 1000) -> DataFrame:
    """Fold report of a multilayer perceptron that learns from each fold's latest ``rows`` training rows.

    The saved model is fitted on the latest rows of the whole table.
    """
    data = training_rows(spark, root)
    feats = md.feature_columns(data)
    folds = md.walk_forward_folds(data)
    runs = md.fit_fold_models(data, folds, feats, lambda: md.mlp_estimator(len(feats)), balanced=False, latest=rows)
    latest = md.latest_rows(data.withColumn("label", md.class_index(F.col(md.TARGET))), rows)
    save_final_model(spark, root, "perceptron", latest, feats, md.mlp_estimator(len(feats)))
    return md.fold_report(md.scored_folds(runs), folds).select("fold", "test_start", "test_end", "accuracy")


def buy_models(spark: SparkSession, root: str) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Training and test rows of a two-month holdout, scored by a buy-versus-rest logistic regression for each penalty."""
    panel = materialize(dataset.feature_panel(spark, root).dropna(subset=HEADLINE_FEATURES))
    split = md.holdout_split(panel)
    rows = (panel.join(split, KEYS)
            .withColumn("label", F.when(F.col(md.TARGET) == 1, 1.0).otherwise(0.0)))
    train, test = md.standardise(rows.filter("role = 'train'"), rows.filter("role = 'test'"), HEADLINE_FEATURES)
    train = md.assembler(HEADLINE_FEATURES).transform(train).persist()
    test = md.assembler(HEADLINE_FEATURES).transform(test).persist()
    n_train = train.count()
    # Each fit is a long row of short jobs: few partitions, and all penalties side by side.
    packed = train.coalesce(-(-n_train // md.ROWS_PER_TASK) or 1).persist()
    penalties = ("none", "l1", "l2", "elasticnet")
    with ThreadPoolExecutor(len(penalties)) as pool:
        models = list(pool.map(lambda penalty: md.logistic(penalty, n_train).fit(packed), penalties))
    packed.unpersist()
    return {penalty: (model.transform(train), model.transform(test)) for penalty, model in zip(penalties, models)}


def buy_cutoff_report(spark: SparkSession, root: str) -> DataFrame:
    """Calls of each buy model at rising probability cutoffs, on training and test rows, to choose a cutoff."""
    scored = [rows.select(F.lit(penalty).alias("penalty"), F.lit(role).alias("role"), vector_to_array("probability")[1].alias("p"), "label")
              for penalty, sides in buy_models(spark, root).items() for role, rows in zip(("train", "test"), sides)]
    return md.cutoff_counts(reduce(DataFrame.unionByName, scored), "p", "label", ["penalty", "role"])


def logistic_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and AUC of the buy models on the holdout, by penalty."""
    out = []
    for penalty, (_, scored) in buy_models(spark, root).items():
        acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        out.append((penalty, acc, md.auc(scored)))
    return spark.createDataFrame(out, "penalty string, accuracy double, auc double")


# ---------------------------------------------------------------- out-of-fold use of the primary model

def oof_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Class probabilities of the boosted model for every test-fold row, from the fold that tests it."""
    scored = boosted_folds(spark, root)[1]
    return scored.select(*KEYS, F.col("p_sell").alias("pred_proba_sell"), F.col("p_hold").alias("pred_proba_hold"),
                         F.col("p_buy").alias("pred_proba_buy"), F.col("pred").alias("primary_pred"))


def meta_labeling(spark: SparkSession, root: str, threshold: float = 0.30) -> DataFrame:
    """Approve or reject each buy or sell signal of the primary model with a
    balanced logistic meta-model validated walk-forward."""
    data = training_rows(spark, root).select(*KEYS, md.TARGET, "atr_14", "rsi_14")
    return md.meta_label(oof_predictions(spark, root), data, threshold)


def meta_filter_report(spark: SparkSession, root: str) -> DataFrame:
    """Per fold, the win rate of the primary model's signals with and without the meta-model's approval."""
    meta = materialize(meta_labeling(spark, root))
    return md.meta_report(meta, md.walk_forward_folds(meta))


def ensemble_vote(spark: SparkSession, root: str) -> DataFrame:
    """Soft and hard votes of the boosted, forest and MLP members on every test-fold row.

    Each member is fitted per walk-forward fold on its own feature list: the
    boosted model on every feature, the forest without the calendar flags and
    the perceptron, on each fold's latest 1,000 training rows, on the headline features.
    """
    data = training_rows(spark, root)
    feats = md.feature_columns(data)
    folds = md.walk_forward_folds(data)
    calendar = {"day_of_week", "quarter", "is_month_start", "is_month_end", "is_quarter_start", "is_quarter_end",
                "is_year_start", "is_year_end", "season"}
    mlp_feats = [c for c in HEADLINE_FEATURES if c in feats]
    return md.vote({
        "boosted": boosted_folds(spark, root)[1],
        "forest": md.scored_folds(md.fit_fold_models(data, folds, [c for c in feats if c not in calendar], md.forest_estimator)),
        "mlp": md.scored_folds(md.fit_fold_models(data, folds, mlp_feats, lambda: md.mlp_estimator(len(mlp_feats)),
                                                  balanced=False, latest=1000)),
    })


# ---------------------------------------------------------------- DuckDB statements of the same results

_LABELS = f"lab AS ({TRIPLE_BARRIER_LABELS_SQL})"

WALK_FORWARD_FOLDS_SQL = f"""
WITH {_LABELS},
r AS (SELECT ticker, date, row_number() OVER (ORDER BY date, ticker) - 1 AS i, count(*) OVER () AS n FROM lab),
f AS (SELECT r.*, fold, n // 6 AS t FROM r CROSS JOIN range(5) AS g(fold))
SELECT CAST(fold AS INTEGER) AS fold, ticker, date,
       CASE WHEN i < n - (5 - fold) * t THEN 'train' ELSE 'test' END AS role
FROM f WHERE i < n - (4 - fold) * t
"""

LABEL_OVERLAP_CHECK_SQL = f"""
WITH RECURSIVE {LABEL_TOUCHES_CTE},
k AS (SELECT *, row_number() OVER s AS rn, count(*) OVER (PARTITION BY ticker) AS n,
             least(CASE WHEN up_at BETWEEN 1 AND 10 THEN up_at ELSE 10 END, CASE WHEN dn_at BETWEEN 1 AND 10 THEN dn_at ELSE 10 END) AS ahead
      FROM t WINDOW s AS (PARTITION BY ticker ORDER BY date)),
d AS (SELECT k.ticker, k.date, l.date AS decided
      FROM k JOIN k l ON l.ticker = k.ticker
       AND l.rn = CASE WHEN k.cusum_event = 0 OR k.atr_14 IS NULL THEN k.rn ELSE least(k.rn + k.ahead, k.n) END),
f AS ({WALK_FORWARD_FOLDS_SQL}), s AS (SELECT fold, min(date) AS test_start FROM f WHERE role = 'test' GROUP BY fold)
SELECT fold, test_start, count(*) AS train_rows, count(*) FILTER (date = test_start) AS same_day,
       count(*) FILTER (decided >= test_start) AS overlapping, count(*) FILTER (decided >= test_start) / count(*) AS share
FROM f JOIN s USING (fold) JOIN d USING (ticker, date) WHERE role = 'train' GROUP BY fold, test_start
"""

HOLDOUT_SPLIT_SQL = f"""
WITH {_LABELS}, c AS (SELECT CAST(max(date) - INTERVAL 2 MONTH AS DATE) AS cut FROM lab)
SELECT ticker, date, CASE WHEN date >= cut THEN 'test' ELSE 'train' END AS role FROM lab, c
"""


# ---------------------------------------------------------------- model-driven signals

# Bars after which a training label has closed, and weeks of history before the first signals.
LABEL_BARS, SKIPPED_WEEKS = 10, 100
# Table that completes a dataset version.
REPORT = "report"


def build_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Build all tables from exchange export to labelled training set and publish them as one new version.

    Returns rows, tickers and dates of each table as read back.  An export without bars
    publishes nothing and returns no rows.
    """
    bars = panel.load_daily_bars(spark, root)
    schema = "stage string, n_rows long, n_tickers long, first_date date, last_date date"
    if bars.isEmpty():
        return spark.createDataFrame([], schema)
    path = new_version(spark, f"{checkpoint_root(spark)}/barwise/datasets/{hashlib.sha256(root.encode()).hexdigest()[:16]}")
    features = training_rows(spark, root).join(panel.exclude_tickers(spark, root).select(*KEYS).distinct(), KEYS, "left_semi")
    known = [c for c in features.columns if not c.startswith("tbm_")]
    targets = labels.triple_barrier_labels(spark, root)
    stages = {"bars": bars, "enriched": panel.enrich_bars_with_rate(spark, root), "adjusted": panel.normalize_prices(spark, root),
              "features": features,
              "dataset": features.select(*known).join(targets.select(*KEYS, *[c for c in targets.columns if c.startswith("tbm_")]), KEYS)}
    for stage, table in stages.items():
        table.write.parquet(f"{path}/{stage}")
    extents = [spark.read.parquet(f"{path}/{stage}").agg(
        F.lit(stage).alias("stage"), F.count(F.lit(1)).alias("n_rows"), F.count_distinct("ticker").alias("n_tickers"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date")) for stage in stages]
    # The report is written last and marks the version as complete.
    reduce(DataFrame.unionByName, extents).coalesce(1).write.parquet(f"{path}/{REPORT}")
    return spark.read.schema(schema).parquet(f"{path}/{REPORT}")


def read_dataset(spark: SparkSession, root: str, stage: str = "dataset") -> DataFrame | None:
    """A stage table of the newest complete dataset, or None."""
    store = f"{checkpoint_root(spark)}/barwise/datasets/{hashlib.sha256(root.encode()).hexdigest()[:16]}"
    path = newest_version(spark, store, f"{REPORT}/_SUCCESS")
    return path and spark.read.parquet(f"{path}/{stage}")


def weekly_signal_dates(spark: SparkSession, root: str) -> DataFrame:
    """The last trading date of every week that ends on Monday, after the first ``SKIPPED_WEEKS`` weeks."""
    week = F.next_day(F.date_sub("date", 1), "MON")
    weekly = panel.bars(spark, root).groupBy(week.alias("week")).agg(F.max("date").alias("signal_date"))
    first = weekly.agg(F.date_add(F.min("week"), 7 * SKIPPED_WEEKS)).scalar()
    return weekly.where(F.col("week") >= first).select("signal_date")


def model_signals(spark: SparkSession, root: str) -> DataFrame:
    """``strategy, signal_date, ticker, signal`` from a Gaussian naive Bayes model refitted at every weekly date.

    The model needs only the count, sum and sum of squares of each feature by class.
    One pass sums them by date; running totals then give the model of every week.
    The totals grow with the calendar and the features, not with the tickers.
    """
    data = training_rows(spark, root)
    inputs = md.assembler(md.feature_columns(data))
    closed = F.lead("date", LABEL_BARS).over(Window.partitionBy("ticker").orderBy("date")).alias("closed")
    bars = panel.bars(spark, root).select(*KEYS).distinct().select(*KEYS, closed)
    rows = inputs.transform(data.withColumn("label", md.class_index(F.col(md.TARGET)))).select(*KEYS, "label", "features")
    # A row teaches the model only after the ticker's bars that decide its label.
    sums = (rows.join(bars, KEYS).where("closed is not null").groupBy(F.col("closed").alias("date"), "label").agg(Summarizer.metrics("count", "sum", "normL2").summary(F.col("features")).alias("s"))
            .select("date", "label", "s.*").orderBy("date").collect())
    weeks = sorted(r[0] for r in weekly_signal_dates(spark, root).collect())
    width = len(inputs.getInputCols())
    counts, totals, squares = np.zeros(3), np.zeros((3, width)), np.zeros((3, width))
    models, at = {}, 0
    for week in weeks:
        while at < len(sums) and sums[at].date < week:
            k = int(sums[at].label)
            counts[k] += sums[at]["count"]
            totals[k] += sums[at]["sum"].toArray()
            squares[k] += sums[at].normL2.toArray() ** 2
            at += 1
        if not counts.any():
            continue
        n = np.maximum(counts, 1)[:, None]
        mean = totals / n
        spread = np.maximum(squares / n - mean ** 2, 1e-9 * (1 + mean ** 2))
        with np.errstate(divide="ignore"):
            models[week] = mean, spread, np.log(counts / max(counts.sum(), 1))

    def predict(frames):
        for frame in frames:
            signals = []
            for week, values in zip(frame.date, frame.pop("inputs")):
                mean, spread, prior = models[week]
                score = prior - 0.5 * (np.log(spread) + (np.asarray(values) - mean) ** 2 / spread).sum(axis=1)
                signals.append(int(np.argmax(score)) - 1)
            yield frame.assign(signal=signals)

    weekly = F.broadcast(spark.createDataFrame([(w,) for w in models], "date date"))
    found = (rows.join(weekly, "date", "left_semi").select("date", "ticker", vector_to_array("features").alias("inputs"))
             .mapInPandas(predict, "date date, ticker string, signal int"))
    return found.select(F.lit("naive_bayes").alias("strategy"), F.col("date").alias("signal_date"), "ticker", "signal")


def signal_backtest(spark: SparkSession, root: str, signals: DataFrame, fee: float = 0.005,
                    cash: float = 1_000_000.0) -> DataFrame:
    """Daily return and equity of the long-only equal-weight book built from weekly ``signals``."""
    bars = panel.bars(spark, root)
    cal = pf.trading_calendar(bars)
    weights = pf.carry_weights(pf.equal_weights(pf.clean_signals(signals, cal)), bars, cal,
                               clean.last_trading_dates(bars))
    returns = pf.ticker_returns(panel.normalized(spark, root))
    return pf.rebalanced_returns(weights, returns, cal, fee, cash).select("strategy", "date", "ret", "equity")


def model_signal_backtest(spark: SparkSession, root: str, fee: float = 0.005, cash: float = 1_000_000.0) -> DataFrame:
    """Daily return and equity of the book built from the refitted model's weekly signals."""
    return signal_backtest(spark, root, materialize(model_signals(spark, root)), fee, cash)


def random_signal_backtest(spark: SparkSession, root: str, seed: int = 42, fee: float = 0.005,
                           cash: float = 1_000_000.0) -> DataFrame:
    """The same book built from seeded random weekly signals: the baseline any model must beat."""
    bars = panel.bars(spark, root)
    signals = pf.random_signals(weekly_signal_dates(spark, root), bars, seed)
    return signal_backtest(spark, root, signals, fee, cash)
