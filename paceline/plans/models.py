"""Decision-tree models predicting the survey's ``treatment`` answer.

The six categorical features, in order, are company_support,
work_interfere, Age, Gender, mental_health_consequence and family_history.
Splits and folds are assigned from a hash of ``response_id``, so they repeat
between runs and never depend on the answers. Category indices follow
Spark's ``StringIndexer``: most frequent first, ties by value.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, OneHotEncoder, OneHotEncoderModel, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceline.operators.relational import union_all

FEATURES = ["company_support", "work_interfere", "Age", "Gender", "mental_health_consequence", "family_history"]
LABEL = "treatment"
DEPTHS = [2, 5, 10, 20, 30]
BINS = [10, 20, 40, 80, 100]
SEED = 12345
#: Counted combinations of answers that one task of the tuning search takes.
COMBINATIONS_PER_TASK = 50_000


class FeatureCardinalityError(ValueError):
    """A feature has more categories than the smallest bin count can hold."""


# ------------------------------------------------------------ splits


def split_flag(key: str = "response_id", test_fraction: float = 0.1, seed: int = SEED):
    """True for test rows: a hash of the key, uniform in [0, 1), below ``test_fraction``."""
    u = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return u < F.lit(test_fraction)


def train_test_split(df: DataFrame, test_fraction: float, key: str = "response_id", seed: int = SEED):
    """(train, test) by a hash of ``key``; the same input always splits the same way."""
    flag = split_flag(key, test_fraction, seed)
    return df.where(~flag), df.where(flag)


def split_assignment(t: DataFrame, test_fraction: float = 0.1) -> DataFrame:
    """response_id and 'train' / 'test' for every row."""
    return t.select("response_id", F.when(split_flag("response_id", test_fraction), "test").otherwise("train").alias("split"))


def fold_column(key: str = "response_id", folds: int = 5, seed: int = SEED + 1):
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(folds)).cast("int")


# ------------------------------------------------------------ indexes and vectors


def _long_answers(t: DataFrame) -> DataFrame:
    pairs = [F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES]
    pairs.append(F.struct(F.lit("label").alias("feature"), F.col(LABEL).alias("value")))
    return t.select(F.inline(F.array(*pairs)))


def feature_indexes(t: DataFrame) -> DataFrame:
    """Index of every non-NULL value of each feature and of the label.

    Counts are aggregated first; the ranking window then sees one row per
    distinct category.
    """
    counts = _long_answers(t).where(F.col("value").isNotNull()).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("count")
    )
    w = Window.partitionBy("feature").orderBy(F.col("count").desc(), F.col("value").asc())
    return counts.select("feature", "value", "count", (F.row_number().over(w) - 1).cast("int").alias("index"))


def feature_cardinality(t: DataFrame, smallest_bins: int = min(BINS)) -> DataFrame:
    """Distinct non-NULL categories per feature, bins needed (one more for unseen values), and whether they fit."""
    long = _long_answers(t).where((F.col("feature") != "label") & F.col("value").isNotNull())
    out = long.groupBy("feature").agg(F.countDistinct("value").alias("categories"))
    return out.select(
        "feature", "categories", (F.col("categories") + 1).alias("needed_bins"),
        ((F.col("categories") + 1) <= smallest_bins).alias("fits"),
    )


def check_feature_cardinality(t: DataFrame, smallest_bins: int = min(BINS)) -> None:
    """Raise ``FeatureCardinalityError`` before any fit when a feature cannot fit in the bins."""
    bad = feature_cardinality(t, smallest_bins).where(~F.col("fits")).collect()
    if bad:
        detail = ", ".join(f"{r['feature']} needs {r['needed_bins']} bins" for r in bad)
        raise FeatureCardinalityError(
            f"categorical features exceed the smallest bin count {smallest_bins}: {detail}; "
            "band or merge categories, or raise the bin grid"
        )


def _one_hot_slot(idx):
    return lambda j: F.when(idx == j, F.lit(1.0)).otherwise(F.lit(0.0))


def feature_vectors(t: DataFrame) -> DataFrame:
    """One-hot feature vector (last index dropped) and label index for every row.

    Each feature's dictionary has one entry per category - the width of its
    block of the vector - so the seven dictionaries fit in one row, which is
    broadcast to the scan of ``t``.
    """
    dicts = feature_indexes(t).groupBy("feature").agg(
        F.map_from_entries(F.collect_list(F.struct("value", "index"))).alias("m"), F.count(F.lit(1)).alias("k")
    )
    names = FEATURES + ["label"]
    one = dicts.agg(
        *[F.first(F.when(F.col("feature") == f, F.struct("m", "k")), ignorenulls=True).alias(f"_d{i}") for i, f in enumerate(names)]
    )
    rows = t.crossJoin(F.broadcast(one))
    blocks = []
    for i, f in enumerate(FEATURES):
        m, k = F.col(f"_d{i}.m"), F.coalesce(F.col(f"_d{i}.k"), F.lit(0))
        idx = F.try_element_at(m, F.col(f))
        block = F.transform(F.sequence(F.lit(0), k - 2), _one_hot_slot(idx))
        blocks.append(F.when(k >= 2, block).otherwise(F.array().cast("array<double>")))
    label = F.try_element_at(F.col(f"_d{len(FEATURES)}.m"), F.col(LABEL)).cast("double")
    return rows.select("response_id", F.concat(*blocks).alias("features"), label.alias("label"))


# ------------------------------------------------------------ pipelines


def label_indexer(df: DataFrame):
    """Label indices fitted on the whole dataset."""
    return StringIndexer(inputCol=LABEL, outputCol="indexedLabel", stringOrderType="frequencyDesc").fit(df)


def feature_indexer(cols=FEATURES, handle_invalid: str = "keep") -> StringIndexer:
    return StringIndexer(
        inputCols=list(cols), outputCols=[f"{c}_idx" for c in cols],
        stringOrderType="frequencyDesc", handleInvalid=handle_invalid,
    )


def counted_answers(train: DataFrame, *keys: str) -> DataFrame:
    """Each combination of answers (and ``keys``) with the ``weight`` of its rows.

    Trees fitted on it equal those fitted on all rows, but the work and the
    task results of every level are bounded by the categories. One row of each
    combination stands alone: a tree needs more rows than a feature has
    categories, and so finds them here wherever ``train`` has them.
    """
    counts = train.groupBy(*FEATURES, LABEL, *keys).agg(F.count(F.lit(1)).cast("double").alias("_n"))
    one = F.lit(1.0)
    weights = F.when(F.col("_n") > 1, F.array(one, F.col("_n") - 1)).otherwise(F.array(one))
    return counts.select(*FEATURES, LABEL, *keys, F.explode(weights).alias("weight"))


def tree(max_depth: int = 5, max_bins: int = 32) -> DecisionTreeClassifier:
    """A Gini tree for the rows of ``counted_answers``."""
    return DecisionTreeClassifier(
        labelCol="indexedLabel", featuresCol="features", weightCol="weight", impurity="gini",
        maxDepth=max_depth, maxBins=max_bins, seed=SEED,
    )


def tree_one_hot(train: DataFrame, labels) -> PipelineModel:
    """Index, one-hot (last category dropped), assemble, then a Gini tree of depth 5 and 32 bins.

    A feature with k training categories becomes k - 1 slots. A value unseen
    in training is indexed k and clipped onto the last category, so it is
    scored with the all-zero block.
    """
    indexer = feature_indexer().fit(train)
    clips = ", ".join(
        f"LEAST(`{c}_idx`, {float(len(lbls) - 1)}) AS `{c}_cidx`" for c, lbls in zip(FEATURES, indexer.labelsArray)
    )
    stages = [
        labels,
        indexer,
        SQLTransformer(statement=f"SELECT *, {clips} FROM __THIS__"),
        OneHotEncoder(
            inputCols=[f"{c}_cidx" for c in FEATURES], outputCols=[f"{c}_vec" for c in FEATURES], dropLast=True,
        ),
        VectorAssembler(inputCols=[f"{c}_vec" for c in FEATURES], outputCol="features"),
        tree(),
    ]
    return Pipeline(stages=stages).fit(counted_answers(train))


def tree_indexed(train: DataFrame, labels) -> PipelineModel:
    """Index and assemble without one-hot: the tree splits on category sets."""
    check_feature_cardinality(train, tree().getMaxBins())
    indexer = feature_indexer().fit(train)
    stages = [labels, indexer, VectorAssembler(inputCols=[f"{c}_idx" for c in FEATURES], outputCol="features"), tree()]
    return Pipeline(stages=stages).fit(counted_answers(train))


def tree_cross_validated(
    train: DataFrame, labels, depths=DEPTHS, bins=BINS, folds: int = 5, parallelism: int = 16
) -> PipelineModel:
    """Grid-search depth x bins by mean k-fold accuracy and refit the best on all training rows.

    Indexers are fitted once, outside the folds; folds come from a hash of
    ``response_id``; the counted answers of every fold are persisted during the
    search and the fold fits run ``parallelism`` at a time.
    """
    check_feature_cardinality(train, min(bins))
    prep = Pipeline(
        stages=[labels, feature_indexer(), VectorAssembler(inputCols=[f"{c}_idx" for c in FEATURES], outputCol="features")]
    ).fit(train)
    data = prep.transform(counted_answers(train.withColumn("fold", fold_column(folds=folds)), "fold")).persist()
    try:
        dt = tree()
        grid = ParamGridBuilder().addGrid(dt.maxDepth, list(depths)).addGrid(dt.maxBins, list(bins)).build()
        cv = CrossValidator(
            estimator=dt, estimatorParamMaps=grid,
            evaluator=MulticlassClassificationEvaluator(labelCol="indexedLabel", weightCol="weight", metricName="accuracy"),
            numFolds=folds, foldCol="fold", parallelism=parallelism, seed=SEED,
        )
        # Every level of every fit runs a task for each partition, so a partition holds many combinations.
        best = cv.fit(data.coalesce(1 + data.count() // COMBINATIONS_PER_TASK)).bestModel
    finally:
        data.unpersist()
    return PipelineModel(stages=list(prep.stages) + [best])


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).select("prediction", "indexedLabel", LABEL, "features")


def evaluate_accuracy(predictions: DataFrame) -> DataFrame:
    """One row: accuracy and test_error = 1 - accuracy."""
    acc = F.avg((F.col("prediction") == F.col("indexedLabel")).cast("double"))
    return predictions.agg(acc.alias("accuracy")).select("accuracy", (1 - F.col("accuracy")).alias("test_error"))


def _report(t: DataFrame, test_fraction: float, fit) -> tuple[DataFrame, PipelineModel]:
    labels = label_indexer(t)
    train, test = train_test_split(t, test_fraction)
    model = fit(train, labels)
    sizes = t.select(split_flag("response_id", test_fraction).alias("_t")).agg(
        F.count_if(~F.col("_t")).alias("train_rows"), F.count_if(F.col("_t")).alias("test_rows")
    )
    report = sizes.crossJoin(evaluate_accuracy(predict(model, test)))
    return report, model


#: Share of rows held out from the training of each tree.
HELD_OUT = {"onehot": 0.3, "indexed": 0.1, "tuned": 0.1}


def one_hot_report(t: DataFrame):
    """(report, model) for the one-hot tree on a 70/30 split."""
    return _report(t, HELD_OUT["onehot"], tree_one_hot)


def indexed_report(t: DataFrame):
    """(report, model) for the category-set tree on a 90/10 split."""
    return _report(t, HELD_OUT["indexed"], tree_indexed)


def tuned_report(t: DataFrame, depths=DEPTHS, bins=BINS, parallelism: int = 16):
    """(report, model) for the grid-tuned tree on a 90/10 split."""
    report, model = _report(t, HELD_OUT["tuned"], lambda tr, lb: tree_cross_validated(tr, lb, depths, bins, parallelism=parallelism))
    best: DecisionTreeClassificationModel = model.stages[-1]
    report = report.select(
        F.lit(best.getMaxDepth()).cast("int").alias("best_max_depth"),
        F.lit(best.getMaxBins()).cast("int").alias("best_max_bins"),
        "train_rows", "test_rows", "accuracy", "test_error",
    )
    return report, model


def score(model: PipelineModel, t: DataFrame) -> DataFrame:
    """response_id, the stored treatment and the predicted treatment value."""
    labels = model.stages[0].labelsArray[0]
    scored = model.transform(t)
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=list(labels)).transform(scored)
    return back.select("response_id", F.col(LABEL).alias("label"), F.col("predicted").alias("prediction"))


def _answers_by_value(model: PipelineModel) -> list[tuple[int, str, list[list[str | None]]]]:
    """For each slot of the feature vector: its number, its feature, and the answers behind each value it can have.

    None stands for answers that training rows did not have.
    """
    slots = []
    for feature, answers in zip(FEATURES, model.stages[1].labelsArray):
        answers = list(answers)
        if any(isinstance(s, OneHotEncoderModel) for s in model.stages):
            slots += [(feature, [[a for a in answers if a != one] + [None], [one]]) for one in answers[:-1]]
        else:
            slots.append((feature, [[a] for a in answers] + [[None]]))
    return [(i, *slot) for i, slot in enumerate(slots)]


def tree_nodes(spark, model: PipelineModel, path: str) -> DataFrame:
    """The nodes of any of the fitted trees as a table, read back from the saved model.

    Columns: id, left_child, right_child (-1 at leaves), is_leaf, feature
    (name, NULL at leaves), categories_left (the answers sent left; NULL among
    them stands for answers not seen in training), prediction (the treatment
    value), impurity, gain and instance count.
    """
    tree_model = model.stages[-1]
    tree_model.write().overwrite().save(path)
    labels = F.array(*[F.lit(x) for x in model.stages[0].labelsArray[0]])
    slots = spark.createDataFrame(_answers_by_value(model), "slot int, feature string, answers array<array<string>>")
    nodes = spark.read.parquet(f"{path}/data").join(F.broadcast(slots), F.col("split.featureIndex") == F.col("slot"), "left")
    is_leaf = F.col("leftChild") < 0
    left = F.col("split.leftCategoriesOrThreshold")
    by_category = F.filter("answers", lambda _, value: F.array_contains(left, value.cast("double")))
    by_threshold = F.filter("answers", lambda _, value: value <= F.get(left, F.lit(0)))
    return nodes.select(
        F.col("id").cast("int").alias("id"),
        F.col("leftChild").cast("int").alias("left_child"),
        F.col("rightChild").cast("int").alias("right_child"),
        is_leaf.alias("is_leaf"),
        F.when(~is_leaf, F.col("feature")).alias("feature"),
        F.when(~is_leaf, F.flatten(F.when(F.col("split.numCategories") >= 0, by_category).otherwise(by_threshold))).alias("categories_left"),
        F.get(labels, F.col("prediction").cast("int")).alias("prediction"),
        F.col("impurity").alias("impurity"),
        F.when(~is_leaf, F.col("gain")).alias("gain"),
        F.aggregate("impurityStats", F.lit(0.0), lambda a, b: a + b).cast("long").alias("instances"),
    )


def holdout_predictions(t: DataFrame, fitted: dict[str, tuple[PipelineModel, float]]) -> DataFrame:
    """What each model predicts for the rows held out from its training.

    ``fitted`` gives, by name, a model and the test share that it was fitted with.
    """
    parts = []
    for name, (model, test_fraction) in fitted.items():
        _, test = train_test_split(t, test_fraction)
        back = IndexToString(inputCol="prediction", outputCol="predicted", labels=list(model.stages[0].labelsArray[0]))
        parts.append(back.transform(model.transform(test)).select(
            F.lit(name).alias("model"), "response_id", *FEATURES, F.col(LABEL).alias("label"), F.col("predicted").alias("prediction")
        ))
    return union_all(*parts)


def readable_trees(t: DataFrame, fitted: dict[str, PipelineModel], path: str) -> DataFrame:
    """The nodes of fitted trees with the answers of ``t`` that go each way and the rows that reach them.

    ``path`` is a new folder for the saved trees. Trees and answers are read
    to the driver: depth and bins bound them. Rows are counted by leaf.
    """
    spark = t.sparkSession
    asked = _long_answers(t).where("feature != 'label'").distinct().collect()
    out = []
    for name, model in fitted.items():
        nodes = {n["id"]: n for n in tree_nodes(spark, model, f"{path}/{name}").collect()}
        known = {f: set(answers) for f, answers in zip(FEATURES, model.stages[1].labelsArray)}
        by_leaf = model.stages[-1].copy().setLeafCol("leaf").transform(PipelineModel(model.stages[:-1]).transform(t)).groupBy("leaf").count()
        leaves = sorted(i for i, n in nodes.items() if n["is_leaf"])  # leaves and nodes are both numbered from left to right
        rows = dict.fromkeys(nodes, 0) | {leaves[int(r["leaf"])]: r["count"] for r in by_leaf.collect()}
        for i in sorted(nodes, reverse=True):  # children have larger numbers than their parent
            n = nodes[i]
            if n["is_leaf"]:
                out.append((name, i, None, None, None, None, None, n["prediction"], rows[i]))
                continue
            rows[i] = rows[n["left_child"]] + rows[n["right_child"]]
            sides = [], []
            for answer in sorted((r["value"] for r in asked if r["feature"] == n["feature"]), key=lambda a: (a is None, a or "")):
                seen = answer if answer in known[n["feature"]] else None
                sides[seen not in n["categories_left"]].append(answer)
            out.append((name, i, n["left_child"], n["right_child"], n["feature"], *sides, None, rows[i]))
    return spark.createDataFrame(
        out, "model string, node int, left_node int, right_node int, feature string, left_answers array<string>, right_answers array<string>, prediction string, rows long"
    )
