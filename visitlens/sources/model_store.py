"""Named, replaceable models under a dataset namespace.

A model is saved under `<store>/models/<namespace>/<name>`; saving again under
the same name replaces it for every later load (as a newer version; nothing is
deleted), and later jobs load it by name. The namespace is
derived from the table folder the model was trained on, so models trained on
different datasets never shadow each other. The store lives in the shared
folder (`visitlens.store.dir`, else under `spark.checkpoint.dir`), reachable
from every node.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from visitlens.operators.boosting import BoostedTreesModel
from visitlens.session import store_dir
from visitlens.sources.versions import commit_version, latest_version, new_version, version_path

PIPELINE = "pipeline"
BOOSTED = "boosted_trees"


def namespace(table_dir: str) -> str:
    """Stable namespace of a table folder."""
    path = table_dir.rstrip("/")
    if not re.match(r"[A-Za-z][\w+.-]*:", path):  # a URI is the same from every working directory
        path = os.path.abspath(path)
    digest = hashlib.sha1(path.encode("utf-8")).hexdigest()[:12]
    base = "".join(ch if ch.isalnum() else "_" for ch in os.path.basename(path))
    return f"{base}_{digest}"


def model_root(spark: SparkSession, table_dir: str) -> str:
    return os.path.join(store_dir(spark), "models", namespace(table_dir))


def save_model(spark: SparkSession, table_dir: str, name: str, model) -> str:
    """Save `model` under `name`; later loads get it in place of any earlier one.

    Each save is a new version folder, published by a catalog row written last;
    earlier versions stay in place and are no longer read.
    """
    root = model_root(spark, table_dir)
    version = new_version()
    kind = BOOSTED if isinstance(model, BoostedTreesModel) else PIPELINE
    path = os.path.join(version_path(os.path.join(root, name), version), kind)
    if kind == BOOSTED:
        model.save(path)
    else:
        model.write().save(path)
    commit_version(spark, root, name, f"{version}/{kind}")
    return path


def load_model(spark: SparkSession, table_dir: str, name: str):
    """Load the latest model stored under `name`; FileNotFoundError when there is none."""
    root = model_root(spark, table_dir)
    latest = latest_version(spark, root, name)
    if latest is None:
        raise FileNotFoundError(f"no stored model named {name!r} under {root}")
    version, kind = latest.split("/")
    path = os.path.join(version_path(os.path.join(root, name), version), kind)
    if kind == BOOSTED:
        return BoostedTreesModel.load(path)
    return PipelineModel.load(path)


def has_model(spark: SparkSession, table_dir: str, name: str) -> bool:
    return latest_version(spark, model_root(spark, table_dir), name) is not None
