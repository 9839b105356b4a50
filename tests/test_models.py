import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from paceline.plans import models, models_sql
from paceline.sources.schemas import SURVEY_STAT
from paceline.sources.tables import read_table
from tests.oracle import assert_matches, duck


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_indexes_and_cardinality_match_expected_sql(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    t = read_table(spark, root, "survey_stat")
    assert_matches(models.feature_indexes(t), duck(root), models_sql.SURVEY_FEATURE_INDEXES_SQL)
    assert_matches(models.feature_cardinality(t), duck(root), models_sql.CHECK_FEATURE_CARDINALITY_SQL)


# Survey answers built below are made up for the tests.


def _stat(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = {f.name: "x" for f in SURVEY_STAT.fields}
        base.update(response_id=i, treatment="Yes")
        base.update(r)
        full.append(tuple(base[f.name] for f in SURVEY_STAT.fields))
    return spark.createDataFrame(full, SURVEY_STAT)


def test_index_order_is_count_then_value(spark):
    t = _stat(spark, [{"Gender": g} for g in ["b", "a", "c", "c"]])
    got = {r["value"]: r["index"] for r in models.feature_indexes(t).where("feature = 'Gender'").collect()}
    assert got == {"c": 0, "a": 1, "b": 2}


def test_vectors_drop_the_last_index(spark):
    t = _stat(spark, [{"Gender": g} for g in ["b", "a", "c", "c"]])
    vec = {r["response_id"]: r["features"] for r in models.feature_vectors(t).collect()}
    # six blocks; Gender has 3 categories -> 2 slots, the other features 1 category -> 0 slots
    assert vec[2] == [1.0, 0.0] and vec[1] == [0.0, 1.0] and vec[0] == [0.0, 0.0]


def test_too_many_categories_fail_before_fitting(spark):
    t = _stat(spark, [{"Age": str(i)} for i in range(12)])
    with pytest.raises(models.FeatureCardinalityError, match="Age needs 13 bins"):
        models.check_feature_cardinality(t, 10)
    many = _stat(spark, [{"Age": str(i)} for i in range(40)])
    with pytest.raises(models.FeatureCardinalityError, match="Age needs 41 bins"):
        models.tree_indexed(many, models.label_indexer(many))


def test_split_is_repeatable_and_near_ten_percent(spark, sf001):
    t = read_table(spark, sf001, "survey_stat")
    a = models.split_assignment(t).collect()
    b = models.split_assignment(t).collect()
    assert a == b
    n = len(a)
    share = sum(r["split"] == "test" for r in a) / n
    assert abs(share - 0.1) <= max(0.01, 3 * (0.09 / n) ** 0.5)


def test_trees_beat_the_majority_class(spark, sf001):
    t = read_table(spark, sf001, "survey_stat")
    test = t.where(models.split_flag("response_id", 0.1))
    majority = test.groupBy("treatment").count().agg(F.max("count")).collect()[0][0] / test.count()
    report, model = models.indexed_report(t)
    r = report.collect()[0]
    assert r["train_rows"] + r["test_rows"] == t.count()
    assert r["accuracy"] >= majority and r["test_error"] == pytest.approx(1 - r["accuracy"])
    report, _ = models.one_hot_report(t)
    r = report.collect()[0]
    assert abs(r["test_rows"] / t.count() - 0.3) <= 0.03


def test_counted_answers_give_the_tree_of_all_rows(spark, sf001, scratch):
    t = read_table(spark, sf001, "survey_stat")
    many = t.unionByName(t.withColumn("response_id", -F.col("response_id") - 1))
    counted, combinations = models.counted_answers(many), t.select(*models.FEATURES, models.LABEL).distinct().count()
    assert counted.agg(F.sum("weight")).first()[0] == many.count()
    assert counted.count() == 2 * combinations < many.count()

    model = models.tree_indexed(many, models.label_indexer(many))
    rows = PipelineModel(model.stages[:-1]).transform(many.withColumn("weight", F.lit(1.0)))
    plain = PipelineModel([*model.stages[:-1], models.tree().fit(rows)])
    nodes = [models.tree_nodes(spark, m, f"{scratch}/{k}").orderBy("id").collect() for k, m in enumerate((model, plain))]
    assert nodes[0] == nodes[1] and len(nodes[0]) > 3


def test_tuned_tree_unseen_values_and_nodes(spark, sf001, scratch):
    t = read_table(spark, sf001, "survey_stat")
    report, model = models.tuned_report(t, depths=[2, 5], bins=[10, 20], parallelism=4)
    r = report.collect()[0]
    assert r["best_max_depth"] in (2, 5) and r["best_max_bins"] in (10, 20)
    unseen = _stat(spark, [{"company_support": "Never seen", "work_interfere": "Often", "Age": "99+", "Gender": "Other",
                            "mental_health_consequence": "No", "family_history": "Yes"}])
    scored = models.score(model, unseen).collect()
    assert scored[0]["prediction"] in ("Yes", "No")
    nodes = models.tree_nodes(spark, model, f"{scratch}/tree").collect()
    assert nodes[0]["id"] == 0 and (nodes[0]["is_leaf"] or nodes[0]["feature"] in models.FEATURES)
    assert sum(n["is_leaf"] for n in nodes) == sum(not n["is_leaf"] for n in nodes) + 1


@pytest.mark.parametrize("fit", [models.tree_one_hot, models.tree_indexed, lambda t, labels: models.tree_cross_validated(t, labels, [5], [20], folds=2)])
def test_following_the_nodes_gives_the_predictions(spark, sf001, scratch, fit):
    t = read_table(spark, sf001, "survey_stat")
    model = fit(t, models.label_indexer(t))
    nodes = {n["id"]: n for n in models.tree_nodes(spark, model, f"{scratch}/tree").collect()}
    known = {f: set(answers) for f, answers in zip(models.FEATURES, model.stages[1].labelsArray)}
    asked = t.select("response_id", *models.FEATURES).unionByName(
        t.limit(50).select((-F.col("response_id") - 1).alias("response_id"), *[F.lit("Never seen").alias(f) if f == "work_interfere" else f for f in models.FEATURES])
    )
    got = {r["response_id"]: r["prediction"] for r in models.score(model, asked.withColumn(models.LABEL, F.lit("Yes"))).collect()}
    assert len(nodes) > 3
    for row in asked.collect():
        node = nodes[0]
        while not node["is_leaf"]:
            answer = row[node["feature"]]
            answer = answer if answer in known[node["feature"]] else None
            node = nodes[node["left_child" if answer in node["categories_left"] else "right_child"]]
        assert node["prediction"] == got[row["response_id"]]


def test_readable_trees_and_holdout_predictions_agree(spark, sf001, scratch):
    t = read_table(spark, sf001, "survey_stat")
    (report, one_hot), (_, indexed) = models.one_hot_report(t), models.indexed_report(t)
    got = models.holdout_predictions(t, {"onehot": (one_hot, 0.3), "indexed": (indexed, 0.1)}).collect()
    mine, expected = [r for r in got if r["model"] == "onehot"], report.collect()[0]
    assert len(mine) == expected["test_rows"]
    assert sum(r["label"] == r["prediction"] for r in mine) / len(mine) == pytest.approx(expected["accuracy"])

    nodes = models.readable_trees(t, {"onehot": one_hot, "indexed": indexed}, f"{scratch}/readable").collect()
    trees = {m: {n["node"]: n for n in nodes if n["model"] == m} for m in ("onehot", "indexed")}
    reached = {m: dict.fromkeys(tree, 0) for m, tree in trees.items()}

    def follow(model, row):
        node = trees[model][0]
        reached[model][0] += 1
        while node["feature"]:
            left, right = (row[node["feature"]] in node[side] for side in ("left_answers", "right_answers"))
            assert left != right
            node = trees[model][node["left_node" if left else "right_node"]]
            reached[model][node["node"]] += 1
        return node["prediction"]

    for row in got:
        assert follow(row["model"], row) == row["prediction"]
    for model in trees:
        reached[model] = dict.fromkeys(trees[model], 0)
        for row in t.select(*models.FEATURES).collect():
            follow(model, row)
        assert reached[model] == {i: n["rows"] for i, n in trees[model].items()}
