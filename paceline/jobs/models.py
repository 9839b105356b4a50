"""Survey model jobs over ``<root>/survey_stat.parquet``."""

from __future__ import annotations

from pyspark.sql import functions as F

from paceline.plans import models
from pyspark.ml import PipelineModel

from paceline.session import checkpoint_root, path_exists, path_fingerprint, work_dir
from paceline.sources.tables import read_table, table_path


def _t(spark, root):
    return read_table(spark, root, "survey_stat")


def survey_feature_indexes(spark, root):
    """Category index of every model feature value and of the label."""
    return models.feature_indexes(_t(spark, root))


def survey_feature_vectors(spark, root):
    """One-hot feature vector and label index per row."""
    return models.feature_vectors(_t(spark, root))


def survey_train_test_split(spark, root):
    """A repeatable 90/10 train/test assignment per row."""
    return models.split_assignment(_t(spark, root), 0.1)


def check_feature_cardinality(spark, root):
    """Whether each feature fits the smallest bin count of the tuning grid."""
    return models.feature_cardinality(_t(spark, root))


def treatment_tree_onehot(spark, root):
    """Hold-out accuracy of a depth-5 tree on one-hot features (70/30)."""
    report, _ = models.one_hot_report(_t(spark, root))
    return report


def treatment_tree_indexed(spark, root):
    """Hold-out accuracy of a depth-5 tree splitting on category sets (90/10)."""
    report, _ = models.indexed_report(_t(spark, root))
    return report


def _model_path(spark, root):
    fp = path_fingerprint(spark, table_path(root, "survey_stat"))
    return f"{checkpoint_root(spark)}/paceline/models/treatment-tree-tuned-{fp}"


def treatment_tree_tuned(spark, root):
    """Tune, refit and report; the best model is saved keyed by its input."""
    report, model = models.tuned_report(_t(spark, root))
    model.write().overwrite().save(_model_path(spark, root))
    return report


def _tuned_model(spark, root):
    """The saved tuned model for this exact input, fitted (and saved) if absent."""
    path = _model_path(spark, root)
    if path_exists(spark, f"{path}/metadata"):
        return PipelineModel.load(path)
    _, model = models.tuned_report(_t(spark, root))
    model.write().overwrite().save(path)
    return model


def describe_tuned_tree(spark, root):
    """The tuned tree's nodes: children, split feature, categories sent left, prediction."""
    return models.tree_nodes(spark, _tuned_model(spark, root), work_dir(spark, "tuned_tree"))


def score_survey_treatment(spark, root):
    """The tuned tree's predicted treatment for every response."""
    return models.score(_tuned_model(spark, root), _t(spark, root))


def survey_stat_load(spark, root):
    """The cleaned export with types taken from the stored file."""
    t = spark.read.parquet(f"{root.rstrip('/')}/survey_stat.parquet")
    return t.select("response_id", *[F.col(c) for c in t.columns if c != "response_id"])


def treatment_holdout_predictions(spark, root):
    """What each of the three trees predicts for the rows held out from its training."""
    t = _t(spark, root)
    fitted = {
        "onehot": (models.one_hot_report(t)[1], models.HELD_OUT["onehot"]),
        "indexed": (models.indexed_report(t)[1], models.HELD_OUT["indexed"]),
        "tuned": (_tuned_model(spark, root), models.HELD_OUT["tuned"]),
    }
    return models.holdout_predictions(t, fitted)


def treatment_tree_nodes(spark, root):
    """The three trees as readable nodes: question, answers sent each way, prediction and rows."""
    t = _t(spark, root)
    fitted = {"onehot": models.one_hot_report(t)[1], "indexed": models.indexed_report(t)[1], "tuned": _tuned_model(spark, root)}
    return models.readable_trees(t, fitted, work_dir(spark, "trees"))
