"""Dataset splits and MLlib model training for the barrier-label classifiers.

Row numbering in date order is a distributed prefix sum: rows are counted per
date (a calendar-sized table), offsets are a running sum over those counts and
each row adds its rank inside its date.  No step sorts the whole table in one
task.  Models are MLlib estimators over a ``VectorAssembler`` column, fitted
fold by fold; each fold's model only ever sees its training rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression,
                                       MultilayerPerceptronClassifier, RandomForestClassifier)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEYS = ["ticker", "date"]
BAR_COLUMNS = ["open", "high", "low", "close", "volume"]
# Calendar columns that identify a period rather than describe the bar.
TIME_COLUMNS = ["day_of_year", "week_of_year", "iso_week", "month"]
CLASSES = [-1, 0, 1]
TARGET = "tbm_10d"
# Training rows per partition of an iterative fit.
ROWS_PER_TASK = 50_000
# Rows of the whole table, times the folds fitted side by side.
ROWS_AT_ONCE = 2_000_000


def feature_columns(df: DataFrame, extra_exclude=()) -> list[str]:
    """Numeric model inputs: everything but keys, OHLCV, labels, period identifiers and ``extra_exclude``."""
    # The event marker decides whether a label can differ from 0, so it is no input.
    skip = set(KEYS) | set(BAR_COLUMNS) | set(TIME_COLUMNS) | {"cusum_event"} | set(extra_exclude)
    numeric = ("double", "float", "int", "bigint", "smallint", "tinyint")
    return [f.name for f in df.schema.fields
            if f.name not in skip and not f.name.startswith("tbm_") and not f.name.startswith("y_")
            and f.dataType.simpleString() in numeric]


def number_rows(df: DataFrame, order=("date", "ticker")) -> DataFrame:
    """Add ``row_idx``: position 0..N-1 in ``(date, ticker)`` order, computed without a global sort."""
    first, second = order
    counts = df.groupBy(first).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(first, (F.sum("_n").over(Window.orderBy(first).rowsBetween(Window.unboundedPreceding, -1)))
                            .alias("_off"))
    within = F.row_number().over(Window.partitionBy(first).orderBy(second)) - 1
    return (df.join(F.broadcast(offsets), first)
            .withColumn("row_idx", F.coalesce(F.col("_off"), F.lit(0)) + within).drop("_off"))


def walk_forward_folds(df: DataFrame, folds: int = 5) -> DataFrame:
    """``fold, ticker, date, role`` for expanding walk-forward folds over ``(date, ticker)`` order.

    With N rows and t = N div (folds + 1), fold i tests rows
    N-(folds-i)t .. N-(folds-1-i)t-1 and trains on every earlier row.
    """
    numbered = number_rows(df.select(*KEYS))
    n = numbered.agg(F.count(F.lit(1))).first()[0]
    t = n // (folds + 1)
    starts = [n - (folds - i) * t for i in range(folds)]
    fold_ids = F.array(*[F.lit(i) for i in range(folds)])
    r = F.col("row_idx")
    out = numbered.select(*KEYS, "row_idx", F.explode(fold_ids).alias("fold"))
    start = F.element_at(F.array(*[F.lit(s) for s in starts]), F.col("fold") + 1)
    role = F.when(r < start, "train").when(r < start + t, "test")
    return (out.withColumn("role", role).filter(F.col("role").isNotNull())
            .select(F.col("fold").cast("int"), *KEYS, "role"))


def label_overlap(folds: DataFrame, decided: DataFrame) -> DataFrame:
    """Training rows of each fold whose label was settled (``decided``) on or after the first test date.

    ``same_day`` counts the training rows dated on that day itself.
    """
    starts = folds.where("role = 'test'").groupBy("fold").agg(F.min("date").alias("test_start"))
    train = folds.where("role = 'train'").join(decided, KEYS).join(F.broadcast(starts), "fold")
    day = F.col("test_start")
    late = F.count_if((F.col("decided") >= day) | (F.col("date") == day))
    return train.groupBy("fold", "test_start").agg(
        F.count(F.lit(1)).alias("train_rows"), F.count_if(F.col("date") == day).alias("same_day"), late.alias("overlapping"),
        (late / F.count(F.lit(1))).alias("share"))


def holdout_split(df: DataFrame, months: int = 2) -> DataFrame:
    """``ticker, date, role``: 'test' on and after the latest date minus ``months`` calendar months."""
    cut = df.agg(F.add_months(F.max("date"), -months).alias("cut"))
    return (df.select(*KEYS).crossJoin(F.broadcast(cut))
            .select(*KEYS, F.when(F.col("date") >= F.col("cut"), "test").otherwise("train").alias("role")))


def sequence_windows(df: DataFrame, features: list[str], lookback: int = 32, label: str = TARGET) -> DataFrame:
    """Per ticker, the ``lookback`` feature rows ending at each row (oldest first) as float lists."""
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(-(lookback - 1), 0)
    row = F.array(*[F.col(c).cast("float") for c in features])
    return (df.select(*KEYS, label, F.collect_list(row).over(w).alias("features"))
            .filter(F.size("features") == lookback)
            .select(*KEYS, "features", F.col(label).cast("int").alias("label")))


# ---------------------------------------------------------------- fitting helpers

def class_index(target: Column) -> Column:
    """Labels -1, 0, 1 as MLlib class indices 0, 1, 2."""
    return (target + 1).cast("double")


def with_balanced_weights(train: DataFrame, label: str = "label", weight: str = "weight") -> DataFrame:
    """``weight`` = N / (k · count of the row's class), the balanced class weight."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    k = counts.count()
    total = counts.agg(F.sum("_c")).first()[0]
    return (train.join(F.broadcast(counts), label)
            .withColumn(weight, F.lit(float(total)) / (F.lit(float(k)) * F.col("_c"))).drop("_c"))


def assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")


def forest_estimator(seed: int = 42, trees: int = 100, depth: int = 10):
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, weightCol="weight", labelCol="label",
                                  featuresCol="features", cacheNodeIds=True)


def tree_estimator(seed: int = 42, depth: int = 10):
    return DecisionTreeClassifier(maxDepth=depth, minInstancesPerNode=1, impurity="gini", seed=seed,
                                  labelCol="label", featuresCol="features")


def mlp_estimator(n_features: int, seed: int = 42, hidden=(512, 256, 128, 64, 32), classes: int = 3,
                  max_iter: int = 200):
    return MultilayerPerceptronClassifier(layers=[n_features, *hidden, classes], seed=seed, maxIter=max_iter,
                                          labelCol="label", featuresCol="features")


def class_probabilities(pred: DataFrame) -> DataFrame:
    """``p_sell, p_hold, p_buy`` columns from a fitted model's output; a class the model never saw gets 0."""
    arr = vector_to_array("probability")
    return pred.withColumns({name: F.coalesce(F.get(arr, F.lit(i)), F.lit(0.0)) for i, name in enumerate(("p_sell", "p_hold", "p_buy"))})


def argmax_class(p_sell: Column, p_hold: Column, p_buy: Column) -> Column:
    """Class -1, 0 or 1 with the largest probability, ties to the lower class."""
    return (F.when((p_sell >= p_hold) & (p_sell >= p_buy), F.lit(-1))
            .when(p_hold >= p_buy, F.lit(0)).otherwise(F.lit(1)))


def fold_scores(pred: DataFrame, predicted: str = "pred", label: str = TARGET) -> Column:
    """Accuracy and buy-class precision (0 when nothing was predicted as buy)."""
    hit = (F.col(predicted) == F.col(label)).cast("double")
    bought = F.col(predicted) == 1
    return [F.avg(hit).alias("accuracy"),
            F.coalesce(F.sum(F.when(bought, hit)) / F.sum(F.when(bought, 1.0)), F.lit(0.0)).alias("buy_precision")]


def fold_sides(data: DataFrame, folds: DataFrame) -> dict[int, tuple[DataFrame, DataFrame]]:
    """Training and test rows of each walk-forward fold.

    A fold is a range in ``(date, ticker)`` order, so the last keys of both sides tell its rows
    apart.  The wide rows are filtered where they lie, not joined.
    """
    last = [F.max(F.when(F.col("role") == role, F.struct("date", "ticker"))).alias(role) for role in ("train", "test")]

    def upto(key) -> Column:
        if key is None:
            return F.lit(False)
        return (F.col("date") < F.lit(key.date)) | ((F.col("date") == F.lit(key.date)) & (F.col("ticker") <= key.ticker))

    return {row.fold: (data.where(upto(row.train)), data.where(upto(row.test) & ~upto(row.train)))
            for row in folds.groupBy("fold").agg(*last).orderBy("fold").collect()}


def fit_fold_models(data: DataFrame, folds: DataFrame, features: list[str], make_estimator,
                    balanced=True, latest: int | None = None, threads: int = 5):
    """Fit one model per fold on its training rows and score its test rows.

    With ``latest``, a model learns from the last ``latest`` training rows only.  Returns ``[(fold, model, test predictions)]``.  Folds are independent, so
    they are fitted concurrently from a thread pool as long as their rows together
    are no more than ``ROWS_AT_ONCE``; larger folds fill the executors by themselves.
    """
    sides = fold_sides(data.withColumn("label", class_index(F.col(TARGET))), folds)

    def one(i):
        train, test = sides[i]
        if latest:
            train = latest_rows(train, latest)
        if balanced:
            train = with_balanced_weights(train)
        inputs = assembler(features)
        rows = inputs.transform(train).select("label", "features", *(["weight"] if balanced else []))
        # Iterative fits run thousands of short stages, so they get few partitions.
        packed = rows.coalesce(-(-train.count() // ROWS_PER_TASK) or 1)
        if latest:
            packed = packed.persist()
        # Trees keep the rows as bin numbers; a second copy of all values would only fill the disks.
        model = PipelineModel([inputs, make_estimator().fit(packed)])
        if latest:
            packed.unpersist()
        scored = class_probabilities(model.transform(test))
        scored = scored.withColumn("pred", argmax_class(F.col("p_sell"), F.col("p_hold"), F.col("p_buy")))
        return i, model, scored

    if not latest:
        threads = min(threads, ROWS_AT_ONCE // max(data.count(), 1))
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(sides)))) as pool:
        return list(pool.map(one, sides))


def fold_report(scored: DataFrame, folds: DataFrame) -> DataFrame:
    """One row per fold: train and test date bounds, accuracy and buy precision of its ``scored`` test rows."""
    bounds = (folds.groupBy("fold")
              .agg(F.min(F.when(F.col("role") == "train", F.col("date"))).alias("train_start"),
                   F.max(F.when(F.col("role") == "train", F.col("date"))).alias("train_end"),
                   F.min(F.when(F.col("role") == "test", F.col("date"))).alias("test_start"),
                   F.max(F.when(F.col("role") == "test", F.col("date"))).alias("test_end")))
    return bounds.join(scored.groupBy("fold").agg(*fold_scores(scored)), "fold").select(
        "fold", "train_start", "train_end", "test_start", "test_end", "accuracy", "buy_precision")


def scored_folds(results) -> DataFrame:
    """Test rows of all folds in one table: ``fold``, keys, target, class probabilities and ``pred``."""
    parts = [scored.select(F.lit(i).cast("int").alias("fold"), *KEYS, TARGET, "p_sell", "p_hold", "p_buy", "pred")
             for i, _, scored in results]
    return reduce(DataFrame.unionByName, parts)


def latest_rows(df: DataFrame, n: int) -> DataFrame:
    """The last ``n`` rows in ``(date, ticker)`` order."""
    return df.orderBy(F.desc("date"), F.desc("ticker")).limit(n)


def rank_auc(scored: DataFrame, by: list[str], score: str, positive: str, ranges: int = 1000) -> DataFrame:
    """Exact area under the ROC curve of a ``score`` from 0 to 1 for a 0/1 column, in every group ``by``.

    The area is the share of pairs, one positive and one negative row, that the score
    puts in order; ties count half.  Rows below a score are counted by ranges of scores
    first, so no task orders all rows of a group.  NULL where a group lacks one kind.
    """
    at = F.floor(F.col(score) * ranges).alias("at")
    values = (scored.groupBy(*by, at, F.col(score).alias("s"))
              .agg(F.sum(F.col(positive).cast("long")).alias("pos"), F.sum(1 - F.col(positive).cast("long")).alias("neg")))
    below = Window.partitionBy(*by).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    starts = values.groupBy(*by, "at").agg(F.sum("neg").alias("n")).select(*by, "at", F.coalesce(F.sum("n").over(below), F.lit(0)).alias("before"))
    inner = Window.partitionBy(*by, "at").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = values.withColumn("inner", F.coalesce(F.sum("neg").over(inner), F.lit(0))).join(starts, [*by, "at"])
    pairs = F.sum(F.col("pos").cast("double") * (F.col("before") + F.col("inner") + F.col("neg") / 2))
    return ranked.groupBy(*by).agg(F.try_divide(pairs, F.sum("pos").cast("double") * F.sum("neg")).alias("auc"))


def auc(scored: DataFrame, label: str = "label", raw: str = "rawPrediction"):
    """Area under ROC, NULL when the rows hold one class only."""
    if scored.select(label).distinct().count() < 2:
        return None
    # Without bins the curve has a point for every distinct score.
    return BinaryClassificationEvaluator(labelCol=label, rawPredictionCol=raw, metricName="areaUnderROC", numBins=0) \
        .evaluate(scored)


def standardise(train: DataFrame, test: DataFrame, features: list[str]):
    """Scale both sides with the training mean and population standard deviation."""
    stats = train.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(features)],
                      *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(features)]).first()

    def scale(df):
        cols = []
        for i, c in enumerate(features):
            m, s = stats[f"m{i}"] or 0.0, stats[f"s{i}"] or 0.0
            cols.append(((F.col(c) - F.lit(m)) / F.lit(s if s > 0 else 1.0)).alias(c))
        return df.select(*[x for x in df.columns if x not in features], *cols)
    return scale(train), scale(test)


def logistic(penalty: str, n_train: int, c: float = 1.0, l1_ratio: float = 0.5) -> LogisticRegression:
    """Binary logistic regression with the penalty scaled like ``C`` on the summed loss."""
    reg = 0.0 if penalty == "none" else 1.0 / (c * n_train)
    mix = {"none": 0.0, "l1": 1.0, "l2": 0.0, "elasticnet": l1_ratio}[penalty]
    return LogisticRegression(regParam=reg, elasticNetParam=mix, standardization=False, maxIter=100, tol=1e-4,
                              labelCol="label", featuresCol="features", family="binomial")


# ---------------------------------------------------------------- evaluation tables

def classification_report(pred: DataFrame, label: str = TARGET, predicted: str = "pred", by: list[str] | None = None,
                          classes=CLASSES) -> DataFrame:
    """Per class precision, recall, F1 and support, then macro and weighted means and
    accuracy, per group ``by``.  An empty denominator gives 0.

    One aggregation pass: each class's counts are conditional sums, so the rows
    are never exploded per class.
    """
    by = by or []
    y, p = F.col(label), F.col(predicted)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum((y == p).cast("long")).alias("hits")]
    for c in classes:
        k = str(c).replace("-", "m")
        aggs += [F.sum(((y == c) & (p == c)).cast("long")).alias(f"tp_{k}"),
                 F.sum((p == c).cast("long")).alias(f"pp_{k}"), F.sum((y == c).cast("long")).alias(f"sup_{k}")]
    counts = pred.groupBy(*by).agg(*aggs)

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    rows = []
    for c in classes:
        k = str(c).replace("-", "m")
        prec, rec = ratio(F.col(f"tp_{k}"), F.col(f"pp_{k}")), ratio(F.col(f"tp_{k}"), F.col(f"sup_{k}"))
        f1 = F.coalesce(F.try_divide(2 * prec * rec, prec + rec), F.lit(0.0))
        rows.append(F.struct(F.lit(str(c)).alias("label"), prec.alias("precision"), rec.alias("recall"),
                             f1.alias("f1"), F.col(f"sup_{k}").alias("support")))
    per_class = counts.select(*by, "n", "hits", F.explode(F.array(*rows)).alias("r")).select(*by, "n", "hits", "r.*")
    means = per_class.groupBy(*by).agg(
        F.first("n").alias("n"), F.first("hits").alias("hits"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"))
    summary = means.select(*by, F.explode(F.array(
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"), F.col("wr").alias("recall"),
                 F.col("wf").alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("accuracy").alias("label"), ratio(F.col("hits"), F.col("n")).alias("precision"),
                 ratio(F.col("hits"), F.col("n")).alias("recall"), ratio(F.col("hits"), F.col("n")).alias("f1"),
                 F.col("n").alias("support")))).alias("r")).select(*by, "r.*")
    return per_class.drop("n", "hits").unionByName(summary)


def fold_classification_report(scored: DataFrame) -> DataFrame:
    """Quality of each class in each fold: a row per class, then the macro and the weighted mean.

    ``scored`` holds ``fold``, the true label, ``pred`` and ``p_sell``, ``p_hold``,
    ``p_buy``.  ``pred_*`` count the rows of a class by predicted class; on the mean
    rows they are sums.  ``auc`` sets a class against the others by its probability.
    """
    calls = ["pred_sell", "pred_hold", "pred_buy"]
    report = classification_report(scored, by=["fold"]).filter("label <> 'accuracy'")
    rows = F.explode(F.array(F.col(TARGET).cast("string"), F.lit("macro avg"), F.lit("weighted avg"))).alias("label")
    called = (scored.select("fold", "pred", rows).groupBy("fold", "label")
              .agg(*[F.count_if(F.col("pred") == c).alias(name) for c, name in zip(CLASSES, calls)]))
    sides = F.explode(F.array(*[F.struct(F.lit(str(c)).alias("label"), F.col(p).alias("p"), (F.col(TARGET) == c).cast("int").alias("y"))
                                for c, p in zip(CLASSES, ("p_sell", "p_hold", "p_buy"))])).alias("side")
    areas = rank_auc(scored.select("fold", sides).select("fold", "side.*"), ["fold", "label"], "p", "y")
    return (report.join(called, ["fold", "label"], "left").join(areas, ["fold", "label"], "left")
            .select("fold", F.col("label").alias("class"), "precision", "recall", "f1", "support",
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in calls], "auc"))


def cutoff_counts(scored: DataFrame, proba: str, label: str, by: list[str], cutoffs=(0.5, 0.6, 0.7, 0.8, 0.9)) -> DataFrame:
    """Right and wrong calls of ``proba >= cutoff`` against a 0/1 ``label`` in every group ``by``, with their ratios.

    A ratio without a denominator is 0.
    """
    called, true = F.col(proba) >= F.col("cutoff"), F.col(label) == 1
    kinds = {"tp": called & true, "fp": called & ~true, "fn": ~called & true, "tn": ~called & ~true}
    counts = (scored.select(*by, proba, label, F.explode(F.array(*[F.lit(float(c)) for c in cutoffs])).alias("cutoff"))
              .groupBy(*by, "cutoff").agg(*[F.count_if(kind).alias(name) for name, kind in kinds.items()]))
    tp, fp, fn, tn = map(F.col, kinds)
    ratios = {"precision": (tp, tp + fp), "recall": (tp, tp + fn), "accuracy": (tp + tn, tp + fp + fn + tn), "f1": (2 * tp, 2 * tp + fp + fn)}
    return counts.select("*", *[F.coalesce(F.try_divide(part, whole), F.lit(0.0)).alias(name) for name, (part, whole) in ratios.items()])


def threshold_metrics(pred: DataFrame, proba: str, label: str, cutoffs=(0.5, 0.6, 0.7, 0.8, 0.9)) -> DataFrame:
    """Precision, recall, F1 and the number of positive calls of ``proba >= cutoff``
    against a 0/1 ``label`` for each cutoff, from one pass of conditional sums."""
    p, y = F.col(proba), F.col(label)
    aggs = [F.sum((y == 1).cast("long")).alias("pos")]
    for i, c in enumerate(cutoffs):
        aggs += [F.sum(((p >= c) & (y == 1)).cast("long")).alias(f"tp{i}"), F.sum((p >= c).cast("long")).alias(f"pp{i}")]
    counts = pred.agg(*aggs)
    rows = []
    for i, c in enumerate(cutoffs):
        prec = F.coalesce(F.try_divide(F.col(f"tp{i}").cast("double"), F.col(f"pp{i}")), F.lit(0.0))
        rec = F.coalesce(F.try_divide(F.col(f"tp{i}").cast("double"), F.col("pos")), F.lit(0.0))
        rows.append(F.struct(F.lit(float(c)).alias("cutoff"), prec.alias("precision"), rec.alias("recall"),
                             F.coalesce(F.try_divide(2 * prec * rec, prec + rec), F.lit(0.0)).alias("f1"),
                             F.col(f"pp{i}").alias("calls")))
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# ---------------------------------------------------------------- meta-labelling and voting

META_INPUTS = ["pred_proba_buy", "pred_proba_sell", "proba_diff", "atr_14", "rsi_14"]


def meta_label(oof: DataFrame, data: DataFrame, threshold: float = 0.30, folds: int = 5) -> DataFrame:
    """Meta-model approval of the primary model's buy and sell calls.

    ``oof``: out-of-fold ``pred_proba_*`` and ``primary_pred``; ``data``: the
    target, ``atr_14`` and ``rsi_14`` per row.  Rows with a non-zero call get
    ``y_meta`` (the call was right) and ``proba_diff``; a balanced logistic model
    on the meta inputs is validated over walk-forward folds of those rows,
    skipping folds whose training or test side has one class, and a call is
    approved when its out-of-fold meta probability exceeds ``threshold``.
    """
    rows = (oof.join(data, KEYS).filter(F.col("primary_pred") != 0)
            .withColumn("y_meta", (F.col("primary_pred") == F.col(TARGET)).cast("int"))
            .withColumn("proba_diff", F.col("pred_proba_buy") - F.col("pred_proba_sell"))).persist()
    base = rows.select(*KEYS, "primary_pred", "y_meta", "proba_diff")
    parts = []
    if not rows.isEmpty():
        split = walk_forward_folds(rows, folds)
        for i in range(folds):
            part = (rows.join(split.filter(F.col("fold") == i).select(*KEYS, "role"), KEYS)
                    .withColumn("label", F.col("y_meta").cast("double")))
            train, test = part.filter("role = 'train'"), part.filter("role = 'test'")
            if train.select("label").distinct().count() < 2 or test.select("label").distinct().count() < 2:
                continue
            model = Pipeline(stages=[assembler(META_INPUTS), LogisticRegression(
                weightCol="weight", labelCol="label", featuresCol="features", maxIter=100, tol=1e-4)]).fit(
                with_balanced_weights(train))
            parts.append(model.transform(test).select(*KEYS, vector_to_array("probability")[1].alias("meta_proba")))
    if parts:
        proba = parts[0]
        for p in parts[1:]:
            proba = proba.unionByName(p)
        meta = base.join(proba, KEYS, "left")
    else:
        meta = base.withColumn("meta_proba", F.lit(None).cast("double"))
    return meta.withColumn("approved", F.coalesce((F.col("meta_proba") > threshold).cast("int"), F.lit(0)))


def meta_report(meta: DataFrame, folds: DataFrame) -> DataFrame:
    """Whether approval pays off: wins of all signals against approved ones, by fold and over all.

    ``meta`` is the result of ``meta_label``, ``folds`` the walk-forward folds of its rows.  Folds
    without a meta-model are left out; AUC and F1 of the ``all`` row are plain means.
    """
    rows = (meta.join(folds.where("role = 'test'").select("fold", *KEYS), KEYS).where("meta_proba is not null")
            .withColumn("fold", F.col("fold").cast("string")))
    called, won = F.col("meta_proba") > 0.5, F.col("y_meta") == 1
    counts = rows.groupBy("fold").agg(
        F.count(F.lit(1)).alias("signals"), F.count_if(won).alias("wins"), F.count_if(F.col("approved") == 1).alias("approved"),
        F.count_if((F.col("approved") == 1) & won).alias("approved_wins"),
        F.coalesce(F.try_divide(2.0 * F.count_if(called & won), F.count_if(called) + F.count_if(won)), F.lit(0.0)).alias("f1"))
    report = counts.join(rank_auc(rows, ["fold"], "meta_proba", "y_meta"), "fold")
    names = ["signals", "wins", "approved", "approved_wins"]
    whole = (report.agg(*[F.sum(c).alias(c) for c in names], F.avg("auc").alias("auc"), F.avg("f1").alias("f1"))
             .where("signals is not null").withColumn("fold", F.lit("all")))
    return report.unionByName(whole).select(
        "fold", *names, F.try_divide("wins", "signals").alias("win_rate"),
        F.try_divide("approved_wins", "approved").alias("approved_win_rate"), "auc", "f1")


def vote(members: dict[str, DataFrame]) -> DataFrame:
    """Soft and hard votes over member outputs ``ticker, date, p_sell, p_hold, p_buy, pred``.

    Soft: the mean of the members' probabilities and its argmax; hard: the
    most frequent member prediction.  Ties go to the lower class.  Only rows
    every member scored are voted on.
    """
    names = list(members)
    joined = None
    for name, df in members.items():
        part = df.select(*KEYS, *[F.col(c).alias(f"{name}_{c}") for c in ("p_sell", "p_hold", "p_buy", "pred")])
        joined = part if joined is None else joined.join(part, KEYS)
    soft = {c: sum((F.col(f"{m}_{c}") for m in names), F.lit(0.0)) / len(names) for c in ("p_sell", "p_hold", "p_buy")}
    votes = {k: sum(((F.col(f"{m}_pred") == k).cast("int") for m in names), F.lit(0)) for k in CLASSES}
    hard = (F.when((votes[-1] >= votes[0]) & (votes[-1] >= votes[1]), F.lit(-1))
            .when(votes[0] >= votes[1], F.lit(0)).otherwise(F.lit(1)))
    return joined.select(*KEYS, soft["p_sell"].alias("soft_proba_sell"), soft["p_hold"].alias("soft_proba_hold"),
                         soft["p_buy"].alias("soft_proba_buy"),
                         argmax_class(soft["p_sell"], soft["p_hold"], soft["p_buy"]).alias("soft_pred"),
                         hard.alias("hard_pred"))
