"""Where jobs keep their state: a folder under the cluster's shared checkpoint directory."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

import plateline


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names in spark.checkpoint.dir.

    Only a local session without one gets a fresh temporary folder, which then
    becomes its checkpoint directory; a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="plateline-")
    sc.setCheckpointDir(root)
    return root


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job: tables, checkpoints and models."""
    return f"{checkpoint_root(spark)}/plateline/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make `plateline` importable by Python workers (for mapInPandas stages).

    Clusters normally install the package or pass it with --py-files; this only
    ships a zip of the package when a worker cannot import it, once per session.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return

    def importable(_):
        import importlib.util
        return importlib.util.find_spec("plateline") is not None

    if not all(sc.parallelize([0], 1).map(importable).collect()):
        package_dir = os.path.dirname(os.path.abspath(plateline.__file__))
        root = checkpoint_root(spark)
        local_root = root[len("file:"):] if root.startswith("file:") else root
        build_dir = local_root if local_root.startswith("/") else tempfile.mkdtemp(prefix="plateline-code-")
        os.makedirs(build_dir, exist_ok=True)
        archive = shutil.make_archive(os.path.join(build_dir, f"plateline-code-{uuid.uuid4().hex[:8]}"), "zip",
                                      root_dir=os.path.dirname(package_dir), base_dir="plateline")
        sc.addPyFile(archive)
    _SHIPPED.add(app)
